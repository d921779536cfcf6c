"""Landing delivery files from a URL manifest into shared storage.

Planning is a DataFrame job: trimmed distinct URLs, their basenames, a
conflict check (two URLs must never land under one name) and an anti-join
with the landing folder's listing. Fetching then runs in executor tasks over
the URLs to download, each written to a temporary name and renamed when
complete, so an interrupted download never looks landed. The destination must
be a POSIX path every executor can write (a shared mount on a cluster).
"""

from __future__ import annotations

import hashlib
import os
import shutil
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracksmith.operators.quality import trim_ws

LANDING_PREFIX = "/landing/"


def manifest_urls(manifest: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty URLs with their basename (text after the last '/')."""
    urls = manifest.select(trim_ws(F.col("url")).alias("url")).where(F.col("url").isNotNull() & (F.col("url") != ""))
    return urls.distinct().withColumn("basename", F.substring_index("url", "/", -1))


def plan_downloads(manifest: DataFrame, landed: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Per URL: ``invalid`` (no basename), ``conflict`` (basename shared), ``skipped`` or ``download``."""
    urls = manifest_urls(manifest)
    # URLs per basename as an aggregate (combines map-side even for a hot basename).
    shared = urls.groupBy("basename").agg(F.count(F.lit(1)).alias("__n"))
    present = landed.where(F.col("length") > 0).select(F.col("path").alias("__path")).distinct()
    with_path = urls.join(shared, "basename").withColumn("__want", F.concat(F.lit(prefix), F.col("basename")))
    joined = with_path.join(present, F.col("__want") == F.col("__path"), "left")
    status = (
        F.when(F.col("basename") == "", "invalid")
        .when(F.col("__n") >= 2, "conflict")
        .when(F.col("__path").isNotNull(), "skipped")
        .otherwise("download")
    )
    return joined.select("url", "basename", status.alias("status"))


def audit_landing(manifest: DataFrame, landed: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Manifest files still missing (absent or empty) and landed files no manifest explains."""
    wanted = (
        manifest_urls(manifest)
        .where(F.col("basename") != "")
        .select(F.concat(F.lit(prefix), F.col("basename")).alias("path"))
        .distinct()
    )
    files = landed.select("path", "length")
    missing = wanted.join(files, "path", "left").where(
        F.col("length").isNull() | (F.col("length") == 0)
    ).select(F.lit("missing").alias("kind"), "path", F.col("length").alias("bytes"))
    unexpected = files.join(wanted, "path", "left_anti").select(
        F.lit("unexpected").alias("kind"), "path", F.col("length").alias("bytes")
    )
    return missing.unionByName(unexpected)


def is_landed(path: str) -> bool:
    """Whether a file is there and holds something."""
    return os.path.exists(path) and os.path.getsize(path) > 0


def digest(path: str) -> str:
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "md5").hexdigest()


def copy_url(url: str, target: str, timeout: float = 60.0) -> int:
    """Stream ``url`` into ``target`` through a temporary name; returns the byte count.

    An existing ``target`` is never replaced (the URL fails instead) unless it is
    empty, as an interrupted download leaves it. The temporary file this call made
    is removed if the download breaks off.
    """
    import urllib.request

    if is_landed(target):
        raise FileExistsError(f"{target} is already present")
    tmp = f"{target}.part-{uuid.uuid4().hex}"
    try:
        with urllib.request.urlopen(url, timeout=timeout) as src, open(tmp, "wb") as dst:
            shutil.copyfileobj(src, dst, 1 << 20)
        size = os.path.getsize(tmp)
        if os.path.exists(target) and not is_landed(target):
            os.replace(tmp, target)
        else:
            os.link(tmp, target)  # fails instead of overwriting a file landed meanwhile
    finally:
        if os.path.exists(tmp):
            os.remove(tmp)
    return size


def _lander(dest: str, fetch: Callable[[str, str], int]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.makedirs(dest, exist_ok=True)
        for batch in batches:
            rows = []
            for url, name in zip(batch["url"], batch["basename"]):
                target = os.path.join(dest, name)
                try:
                    if is_landed(target):
                        rows.append(("skipped", os.path.getsize(target), None, None))
                    else:
                        size = fetch(url, target)
                        rows.append(("downloaded", size, digest(target), None))
                except Exception as exc:  # one failed URL does not stop the rest
                    rows.append(("failed", None, None, f"{type(exc).__name__}: {exc}"))
            status, size, md5, error = zip(*rows) if rows else ((),) * 4
            yield batch.assign(status=status, bytes=pd.array(size, dtype="Int64"), md5=md5, error=error)

    return run


def fetch_manifest(
    manifest: DataFrame,
    landed: DataFrame,
    dest: str,
    fetch: Callable[[str, str], int] = copy_url,
    prefix: str = LANDING_PREFIX,
    partitions: int | None = None,
) -> DataFrame:
    """Land every URL planned for download; one status row per manifest URL.

    Rows planned as ``skipped``, ``invalid`` or ``conflict`` keep that status;
    the rest become ``downloaded``, with size and MD5 digest, or ``failed`` with the
    error text. A file that is already in ``dest``, from an earlier run or a retried
    task, is ``skipped``; an empty one is fetched again.
    ``partitions`` bounds the number of concurrent downloads.
    """
    plan = plan_downloads(manifest, landed, prefix)
    todo = plan.where(F.col("status") == "download").select("url", "basename")
    if partitions:
        todo = todo.repartition(partitions, "url")
    fetched = todo.mapInPandas(
        _lander(dest, fetch), schema="url string, basename string, status string, bytes long, md5 string, error string"
    )
    rest = plan.where(F.col("status") != "download").select(
        "url", "basename", "status", F.lit(None).cast("long").alias("bytes"), F.lit(None).cast("string").alias("md5"), F.lit(None).cast("string").alias("error")
    )
    return fetched.unionByName(rest)


def runs_by_file(ledger: DataFrame) -> DataFrame:
    """Per file: its status in each run, by run number, and size and digest since it landed.

    ``ledger`` holds the rows of :func:`fetch_manifest` for several runs, numbered in ``run``.
    """
    landed = F.when(F.col("status") == "downloaded", F.struct("run", "bytes", "md5"))
    per_file = ledger.groupBy("basename").agg(F.map_from_entries(F.collect_list(F.struct("run", "status"))).alias("runs"), F.max(landed).alias("landed"))
    return per_file.select("basename", "runs", "landed.bytes", "landed.md5")
