"""Column expressions used by the jobs: calendar, week labels, WKT shapes, requests."""
