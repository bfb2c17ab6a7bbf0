"""Readers and writers: Parquet tables, text link/label/matrix/vector files, shard files
and the stored inverted index."""
