"""Readers and writers: raw landing tables, bulk CSV files, stored layers, report CSVs."""
