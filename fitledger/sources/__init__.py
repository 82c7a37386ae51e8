"""Schemas, readers and writers for raw data files, report files and output tables."""
