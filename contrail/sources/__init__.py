"""Readers: the study's tables (Parquet) and the delivered CSV files."""

from contrail.sources.tables import StudyTables, load_study_tables, read_table

__all__ = ["StudyTables", "load_study_tables", "read_table"]
