"""Keyword search and link ranking over large web corpora, as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  -- column expressions: white-space stripping, tab/space splitting with
  the trailing-field rule of text edge files, case folding, strict integer parsing and
  Java-style number printing.
* ``sources``    -- readers and writers: typed table loading, text edge/label/matrix/vector
  readers with quarantine, tab-separated sinks, shard file ingestion and the stored index.
* ``operators``  -- DataFrame -> DataFrame building blocks: record framing of corpus
  lines, the inverted index, keyword scans and counts, and the link-ranking operators.
* ``plans``      -- whole jobs that read a folder of tables and return a result
  (each is also a named query of the command line).
* ``streaming``  -- Structured Streaming versions of the request log and crawler feed jobs.
"""

__version__ = "0.1.0"
