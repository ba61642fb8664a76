"""Readers and writers for raw files, the lake, the warehouse and CSV exports."""
