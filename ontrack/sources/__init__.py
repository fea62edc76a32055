"""Reading and writing tables: Parquet inputs, CSV, JDBC, appends, upserts and snapshots."""
