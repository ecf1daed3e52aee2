"""Jobs, organized by domain.

Each domain has modules that take DataFrames and paths, and a ``queries`` module whose functions
take ``(spark, data_dir)`` and run one job over a folder of Parquet tables.
"""
