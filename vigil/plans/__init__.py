"""End-to-end jobs and named queries taking ``(spark, base_dir)``."""
