"""Data I/O: declared schemas, Parquet and CSV tables, saved pages and workbooks."""
