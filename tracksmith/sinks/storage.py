"""Storage conventions: write-once outputs, committed attempts and versions.

Nothing here deletes data. Outputs become visible through Hadoop's ``_SUCCESS``
marker, which the output committer writes only after every task committed:

* :func:`write_once` keeps a complete existing output and refuses to build on
  top of a partial one (a folder without the marker), naming it in the error;
* :func:`stage_once` writes each try into a fresh ``attempt-*`` folder, so a
  restart after a stop ignores the partial try and resumes without deleting it;
* :func:`publish_version` / :func:`latest_version` give a table or report a new
  immutable version per change; readers see the newest committed version, so a
  replacement is a single commit and readers never see a half-written state.

The shared folder comes from the session's ``spark.checkpoint.dir``. Only a
local-mode session without that setting falls back to a fresh temporary folder.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


class IncompleteOutputError(RuntimeError):
    """An output folder exists but was never completed."""


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    fallback = tempfile.mkdtemp(prefix="tracksmith-")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


# Version of the stored layouts (tables, stream state, report rows). Raise it
# when a job's output columns or streaming plan change, so new runs never
# resume from state or reuse write-once output of an older layout.
LAYOUT_VERSION = 5


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for this library's stored outputs."""
    return "/".join([shared_dir(spark), "tracksmith", f"v{LAYOUT_VERSION}", *parts])


def file_system(spark: SparkSession, path: str):
    """Hadoop file system and path object for ``path`` (any supported scheme)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = file_system(spark, path)
    return bool(fs.exists(jpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/{SUCCESS}")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers and run notes), replacing none."""
    fs, jpath = file_system(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(r.value for r in spark.read.text(path).collect())


def _write(df: DataFrame, path: str, files: int | None, fmt: str = "parquet", **options) -> None:
    out = df.repartition(files) if files else df
    out.write.format(fmt).options(**options).save(path)


def write_once(
    df: DataFrame, path: str, files: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Write ``df`` to ``path`` unless a complete output is already there.

    Returns the stored table. ``files`` spreads rows round-robin over that many
    output files; leave it ``None`` at scale to keep the natural partitioning.
    """
    spark = df.sparkSession
    if is_complete(spark, path):
        return spark.read.format(fmt).load(path)
    if path_exists(spark, path):
        raise IncompleteOutputError(f"output {path} exists without {SUCCESS}; it is not trusted")
    _write(df, path, files, fmt)
    return spark.read.format(fmt).load(path)


def committed_attempt(spark: SparkSession, root: str) -> str | None:
    """First committed ``attempt-*`` folder under ``root``, or None."""
    for name in child_dirs(spark, root):
        if name.startswith("attempt-") and is_complete(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def stage_once(
    spark: SparkSession,
    build: Callable[[], DataFrame],
    root: str,
    files: int | None = None,
    fmt: str = "parquet",
) -> tuple[DataFrame, bool]:
    """Run a resumable stage: reuse its committed output or write a new attempt.

    Returns the stored table and whether this call computed it. Partial
    attempts left by a stop are detected by their missing marker and ignored.
    """
    done = committed_attempt(spark, root)
    if done:
        return spark.read.format(fmt).load(done), False
    path = f"{root}/attempt-{uuid.uuid4().hex}"
    _write(build(), path, files, fmt)
    return spark.read.format(fmt).load(path), True


_VERSION = re.compile(r"^v=(\d{10})-(.+)$")


def versions(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """(number, tag, path) of all committed versions under ``root``, oldest first."""
    found = []
    for name in child_dirs(spark, root):
        m = _VERSION.match(name)
        if m and is_complete(spark, f"{root}/{name}"):
            found.append((int(m.group(1)), m.group(2), f"{root}/{name}"))
    return sorted(found)


def latest_version(spark: SparkSession, root: str) -> tuple[int, str, str] | None:
    """(number, tag, path) of the newest committed version under ``root``."""
    found = versions(spark, root)
    return found[-1] if found else None


def has_version(spark: SparkSession, root: str, tag: str) -> bool:
    """Whether any committed version under ``root`` carries ``tag``."""
    return any(t == tag for _, t, _ in versions(spark, root))


def publish_version(
    df: DataFrame,
    root: str,
    tag: str | None = None,
    files: int | None = None,
    fmt: str = "parquet",
    **options,
) -> str:
    """Store ``df`` as the next version under ``root`` and return its path.

    The version becomes current when its commit marker appears, so replacing a
    table or report is one commit; earlier versions stay readable.
    """
    spark = df.sparkSession
    current = latest_version(spark, root)
    number = current[0] + 1 if current else 1
    safe_tag = re.sub(r"[^A-Za-z0-9_.-]", "_", tag or uuid.uuid4().hex)
    path = f"{root}/v={number:010d}-{safe_tag}"
    _write(df, path, files, fmt, **options)
    return path


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", **options) -> DataFrame:
    current = latest_version(spark, root)
    if current is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.format(fmt).options(**options).load(current[2])


def content_fingerprint(df: DataFrame, *cols: str) -> str:
    """Order-independent fingerprint of a table's rows.

    Count, XOR and exact sum of the row hashes. XOR alone cancels a repeated
    row, so two tables differing only in duplicated rows would share it; the
    decimal sum keeps multiplicity and cannot overflow. One distributed
    aggregation; the driver receives a single row.
    """
    columns = [F.col(c) for c in (cols or df.columns)]
    h = F.xxhash64(*columns)
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.bit_xor(h), F.lit(0)).alias("h"),
        F.coalesce(F.sum(h.cast("decimal(38,0)")), F.lit(0)).alias("s"),
    ).first()
    s = int(row["s"]) % (1 << 64)
    return f"{row['n']}-{row['h'] & 0xFFFFFFFFFFFFFFFF:016x}{s:016x}"


def file_states(*dfs: DataFrame) -> dict[str, str]:
    """Length and modification time of every file behind file-based DataFrames, with one listing per folder."""
    states = {}
    for df in dfs:
        wanted = set(df.inputFiles())
        for folder in sorted({f.rpartition("/")[0] for f in wanted}):
            fs, jpath = file_system(df.sparkSession, folder)
            found = {f"{folder}/{st.getPath().toUri().getRawPath().rpartition('/')[2]}": st for st in fs.listStatus(jpath)}
            states |= {f: f"{found[f].getLen()}:{found[f].getModificationTime()}" for f in sorted(wanted & found.keys())}
    return states


def input_fingerprint(*dfs: DataFrame) -> str:
    """Fingerprint of the files behind file-based DataFrames (paths, sizes, times).

    Reads only file metadata; a changed input gives a new fingerprint and so a
    fresh output location.
    """
    parts = [f"{path}:{state}" for df in dfs for path, state in file_states(df).items()]
    return hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]
