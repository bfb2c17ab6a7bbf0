"""DataFrame -> DataFrame operators for corpus framing, indexing, search and ranking."""
