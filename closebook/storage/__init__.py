"""Output storage: tables, report stores, workbooks and CSV files, all published atomically."""
