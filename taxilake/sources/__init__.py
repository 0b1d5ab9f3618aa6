"""Readers and writers: raw files, the trips and zones tables, metric tables, landing."""
