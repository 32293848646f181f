"""Jobs: each reads a folder of stored tables and returns (and, where it stores
something, writes) one result.  Every job takes ``(spark, tables_dir)``."""
