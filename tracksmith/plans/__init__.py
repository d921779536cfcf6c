"""Ready-to-run jobs over a folder of catalogue tables.

Every job is a function ``job(spark, root)`` that reads ``<root>/<table>.parquet``
and returns a DataFrame. Jobs that store results (ingest, enrich, reports,
merges, streams, landing) write under the session's shared folder
(``spark.checkpoint.dir``) and return what they stored.
"""
