"""End-to-end jobs. Each module offers DataFrame functions and ``*_job(spark, data_dir)`` entry points."""
