"""Data sources: Parquet tables, the catalog, databases, SQL templates and workbooks."""
