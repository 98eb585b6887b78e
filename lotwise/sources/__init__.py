"""Readers for stored tables, file directories, broker exports, exchange workbooks and CSV files with headers."""
