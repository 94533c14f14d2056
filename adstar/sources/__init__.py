"""Readers and writers: raw tables, posted JSON batches, spreadsheet CSV files and the
partitioned warehouse store."""
