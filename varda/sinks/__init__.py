"""Writers: typed Parquet tables with create, append, keyed upsert and day replacement."""
