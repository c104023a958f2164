"""Read-only reports for preparing a migration, previewing a sync and reviewing the target.

Each report is a function that takes a SparkSession and either a folder of Parquet tables or DataFrames keyed by name.
"""
