"""tessera: warehouse loads, marts and streams written as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   - readers with declared schemas (Parquet, CSV, JSON pages, JDBC, topics)
* ``sinks``     - full refresh, partition replace, tables with one partition per load
* ``functions`` - column expressions (geo distance, name-based UUIDs, text splits, dates)
* ``operators`` - reusable DataFrame operators (latest per key, rank bands, islands,
  merges, surrogate keys, constraint checks, proximity joins)
* ``plans``     - the marts and warehouse loads built from those pieces
* ``streaming`` - Structured Streaming jobs reusing the batch transforms
"""

__version__ = "0.1.0"
