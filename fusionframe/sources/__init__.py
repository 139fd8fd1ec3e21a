"""Readers and writers: parquet tables, metadata CSV, media, feature store,
checkpoints and prediction files."""
