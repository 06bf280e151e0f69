"""End-to-end jobs: each ``*_job(spark, source_dir)`` reads the source tables
of a folder and returns the lazy result DataFrame of one query."""
