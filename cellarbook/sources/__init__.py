"""Readers and writers for raw input directories, the Parquet archive and result table stores."""
