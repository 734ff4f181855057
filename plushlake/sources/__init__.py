"""Reading and writing the shop tables: Parquet folders, CSV files, JDBC and snapshots."""
