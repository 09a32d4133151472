"""Reading and writing: raw tables, CSV with encoding fallback, Parquet codecs, output areas."""
