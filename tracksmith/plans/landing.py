"""Jobs that plan, perform and audit the landing of delivery files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracksmith.sinks.storage import input_fingerprint, latest_version, publish_version, versions, workspace
from tracksmith.sources import landing
from tracksmith.sources.tables import read_table


def plan_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Per manifest URL: already landed, to download, or rejected before any fetch."""
    return landing.plan_downloads(read_table(spark, root, "file_manifest"), read_table(spark, root, "landed_files"))


_URLS_CTE = """
u AS (SELECT DISTINCT regexp_replace(url, '^\\s+|\\s+$', '', 'g') AS url FROM file_manifest
      WHERE url IS NOT NULL AND regexp_replace(url, '^\\s+|\\s+$', '', 'g') <> ''),
b AS (SELECT url, regexp_extract(url, '[^/]*$') AS basename FROM u)"""

PLAN_DOWNLOADS_SQL = "WITH " + _URLS_CTE + """
SELECT url, basename,
       CASE WHEN basename = '' THEN 'invalid'
            WHEN count(*) OVER (PARTITION BY basename) >= 2 THEN 'conflict'
            WHEN EXISTS (SELECT 1 FROM landed_files f WHERE f.path = '/landing/' || b.basename AND f.length > 0)
              THEN 'skipped'
            ELSE 'download' END AS status
FROM b
"""


def landing_audit(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files still missing and landed files no manifest explains."""
    return landing.audit_landing(read_table(spark, root, "file_manifest"), read_table(spark, root, "landed_files"))


LANDING_AUDIT_SQL = "WITH " + _URLS_CTE + """,
w AS (SELECT DISTINCT '/landing/' || basename AS path FROM b WHERE basename <> '')
SELECT 'missing' AS kind, w.path, f.length AS bytes FROM w LEFT JOIN landed_files f ON f.path = w.path
WHERE f.path IS NULL OR f.length = 0
UNION ALL
SELECT 'unexpected', f.path, f.length FROM landed_files f WHERE f.path NOT IN (SELECT path FROM w)
"""


def fetch_manifest(spark: SparkSession, root: str, dest: str | None = None, fetch=landing.copy_url, partitions: int | None = 16) -> DataFrame:
    """Land every manifest URL not yet landed; one status row per URL.

    Each run stores its own statuses. Files that are present are skipped, so a
    later run fetches again only what failed or what a stopped run left out.

    ``dest`` defaults to a ``landing`` folder under the shared folder; it must
    be a path every executor can write through the local file system.
    """
    manifest = read_table(spark, root, "file_manifest")
    landed = read_table(spark, root, "landed_files")
    run = workspace(spark, "fetch_manifest", input_fingerprint(manifest, landed))
    target = dest or local_path(workspace(spark, "landing"))
    status = landing.fetch_manifest(manifest, landed, target, fetch, partitions=partitions)
    return spark.read.parquet(publish_version(status, f"{run}/status"))


def local_path(uri: str) -> str:
    """The path of a ``file:`` URI; other stores are refused, since files are landed through the local file system."""
    path = uri[len("file:"):] if uri.startswith("file:") else uri
    if "://" in path:
        raise ValueError(f"files cannot be landed in {uri}; name a folder that every executor can write as dest")
    return path


def land_run(manifest: DataFrame, dest: str, ledger: str, fetch=landing.copy_url, partitions: int | None = 16) -> DataFrame:
    """One run over all listed files: fetch those that have not landed in ``dest``, and note the run in the ledger.

    Repeat it until :func:`missing_files` is empty. What has landed is never fetched again, and a download counts as
    landed only when it is whole. Returns the ledger: a row per file and run, with the full text of each error.
    """
    spark = manifest.sparkSession
    nothing = spark.createDataFrame([], "path string, length long")  # the folder itself tells what has landed
    last = latest_version(spark, ledger)
    run = last[0] + 1 if last else 1
    status = landing.fetch_manifest(manifest, nothing, dest, fetch, partitions=partitions).withColumn("run", F.lit(run))
    publish_version(status, ledger, tag="run")
    return read_ledger(spark, ledger)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """All finished runs of a ledger."""
    return spark.read.parquet(*[path for _, _, path in versions(spark, ledger)])


def missing_files(ledger: DataFrame) -> DataFrame:
    """Listed files that the latest run left without a landed file, with the reason."""
    latest = ledger.agg(F.max("run").alias("run"))
    return ledger.join(F.broadcast(latest), "run").where(~F.col("status").isin("downloaded", "skipped")).select("url", "basename", "status", "error")
