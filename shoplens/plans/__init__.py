"""Queries and jobs over a folder of shop tables, each a function of ``(spark, data_dir)``."""
