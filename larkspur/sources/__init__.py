"""Readers and writers: text, CSV, JSON, Parquet, JDBC, LIBSVM and message topics."""
