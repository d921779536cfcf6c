"""tracksmith: Spark jobs for song-catalogue data.

The library lands delivered catalogue text as Parquet tables, labels artists
through a first-name lexicon and logged entity lookups, normalizes those labels
reproducibly and publishes count reports. Every operation is a DataFrame
transformation; the caller owns the SparkSession and passes paths in.

Packages:

* ``functions``  column expressions (line splitting, keyed draws, JSON paths,
  name normal forms, URL building)
* ``sources``    table readers, delivery-line parsing and file landing
* ``sinks``      write-once storage, versioned tables and report publishing
* ``operators``  labelling, reports, audits, lookups, merges, sketches, graphs
* ``streaming``  Structured Streaming jobs over delivered lines and responses
* ``plans``      ready-to-run jobs over a folder of catalogue tables
"""

__all__ = ["functions", "sources", "sinks", "operators", "streaming", "plans"]
