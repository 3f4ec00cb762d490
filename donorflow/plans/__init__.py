"""Whole jobs and query entry points taking (spark, data_dir)."""
