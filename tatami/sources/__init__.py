"""Reading and writing: table folders, stored pages, snapshots (Parquet, CSV) and JDBC."""
