"""Sinks: the raw Avro archive, the per-batch clean Parquet folders and the batch log."""
