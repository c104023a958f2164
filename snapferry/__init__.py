"""Migrate related tables with Spark and keep them in sync using full source snapshots."""
