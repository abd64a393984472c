"""Data I/O: declared schemas, table directories, CSV files and stored tables."""
