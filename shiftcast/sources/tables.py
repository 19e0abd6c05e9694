"""Managed tables in the shared folder.

Jobs write their outputs as Parquet tables under a folder every executor can
reach: ``spark.checkpoint.dir`` (or ``spark.shiftcast.tables.dir`` when set).
Writing a table and reading it back is also how long plans cut their lineage,
so a lost executor only recomputes from the last written table.
"""

from __future__ import annotations

import hashlib
import json
import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

TABLES_CONF = "spark.shiftcast.tables.dir"
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session's configuration."""
    explicit = spark.conf.get(TABLES_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/") + "/shiftcast"
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/") + "/shiftcast"
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        # One machine: a temporary folder reaches every task.
        app = spark.sparkContext.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="shiftcast-")
        return _LOCAL_ROOTS[app]
    raise RuntimeError(
        "No shared folder: set spark.checkpoint.dir (or spark.shiftcast.tables.dir) "
        "to a folder all executors can read and write")


def table_path(spark: SparkSession, name: str) -> str:
    return f"{shared_root(spark)}/tables/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate data."""
    return f"{shared_root(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                dynamic: bool = False) -> None:
    """Replace the table at ``path``.

    With ``dynamic=True`` only the partitions present in ``df`` are replaced,
    which is how a single measure's models or a month of rows are refreshed.
    """
    if partition_by:
        # Group rows by partition value before writing: adaptive execution
        # coalesces small groups and splits large ones, so each partition
        # folder gets a few right-sized files instead of one per task.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if dynamic:
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the table at ``path`` and return the written table."""
    write_table(df, path, partition_by)
    out = df.sparkSession.read.parquet(path)
    # Partition columns come back last; keep the producer's column order.
    return out.select(*df.columns)


def save_named(df: DataFrame, database: str, name: str) -> DataFrame:
    """Replace the table ``database.name`` in the session's catalog and return it, read by name.

    The database is created if it is missing. Each version has its own folder, so
    results that read an earlier one stay readable.
    """
    spark = df.sparkSession
    folder = f"{shared_root(spark)}/databases/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{folder}'")
    (df.write.mode("overwrite").option("path", f"{folder}/{name}-{uuid.uuid4().hex[:12]}")
     .saveAsTable(f"`{database}`.`{name}`"))
    return spark.table(f"`{database}`.`{name}`")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def delete_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file atomically (write then rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    fs = final.getFileSystem(conf)
    tmp = jvm.org.apache.hadoop.fs.Path(path + f".{uuid.uuid4().hex[:8]}.tmp")
    stream = fs.create(tmp, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(tmp, final)


def read_text(spark: SparkSession, path: str) -> str | None:
    if not path_exists(spark, path):
        return None
    rows = spark.read.text(path, wholetext=True).collect()
    return rows[0][0] if rows else ""


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return the written copy.

    Each call has its own folder, so a result that is still in use stays readable.
    Used after expensive steps (model fits) that later steps read more than
    once: it cuts the lineage, so a lost executor does not refit, and keeps
    the optimizer from inlining the fit expressions into every consumer.
    """
    return save_and_reload(df, scratch_path(df.sparkSession, name))


def latest_snapshot(spark: SparkSession, table: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest complete snapshot of ``table``; (0, None) without one."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(f"{table}/snapshot-*/_SUCCESS")
    fs = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getParent().getName() for f in fs.globStatus(found) or []]
    if not names:
        return 0, None
    newest = max(int(n.rpartition("-")[2]) for n in names)
    return newest, spark.read.parquet(f"{table}/snapshot-{newest:09d}")


def publish_snapshot(df: DataFrame, table: str, after: int) -> DataFrame:
    """Write ``df`` as the snapshot that follows number ``after``.

    Earlier snapshots stay as they are: readers keep what they read, and a writer
    that stops half-way leaves the last complete snapshot in force.
    """
    return save_and_reload(df, f"{table}/snapshot-{after + 1:09d}")


def current_folders(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list of ``table`` and its entries: for each key, the folder that holds its rows."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/current-*.json")
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    lists = sorted(f.getPath().toString() for f in fs.globStatus(hpath) or [])
    if not lists:
        return 0, {}
    return int(lists[-1].rpartition("-")[2][:-5]), json.loads(read_text(spark, lists[-1]))


def replace_groups(df: DataFrame, table: str, key: Column, after: int, kept: dict[str, str]) -> dict[str, str]:
    """Write the rows of some keys (texts) in folders of their own and publish the list that follows number ``after``.

    Folders of other keys are left as they are. Replaced ones stay too, for results that
    still read them.
    """
    spark = df.sparkSession
    folder = f"{table}/rows-{uuid.uuid4().hex[:12]}"
    write_table(df.withColumn("_key", key), folder, ["_key"])
    keys = [r[0] for r in spark.read.schema("_key string").parquet(folder).distinct().collect()]
    folders = kept | {k: f"{folder}/_key={k}" for k in keys}
    write_text(spark, f"{table}/current-{after + 1:09d}.json", json.dumps(folders))
    return folders


def content_tag(spark: SparkSession, *paths: str) -> str:
    """A short name for what lies at ``paths`` now: it changes when files are added or replaced."""
    seen = []
    for path in paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(p):
            size = fs.getContentSummary(p)
            seen.append((path, size.getLength(), size.getFileCount(), fs.getFileStatus(p).getModificationTime()))
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:12]
