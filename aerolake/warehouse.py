"""Where jobs write their tables, and how.

A :class:`Warehouse` is a folder of Parquet tables. Its root comes from the
caller; :func:`session_warehouse` derives one from the session setting
``spark.aerolake.warehouse.dir``, else from ``spark.sql.warehouse.dir``, which
on a cluster names shared storage. Tables are written whole (overwrite) or by
partition (dynamic overwrite). When the new contents are computed from the old,
the old ones stay until all new ones are written, so a lost executor or a crash mid-write
can be replayed without losing the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.aerolake.warehouse.dir"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this process created."""
    fs, hpath = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def _clustered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Rebalance rows by the partition columns before a partitioned write.

    Each table partition is then written by few tasks (few files), while
    adaptive execution still splits a skewed partition over several tasks and
    merges small ones.
    """
    if not partition_by:
        return df
    return df.hint("rebalance", *partition_by)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext._jsc.sc().getCheckpointDir().getOrElse(None) if hasattr(
        spark.sparkContext, "_jsc") else None


def session_warehouse(spark: SparkSession, namespace: str) -> "Warehouse":
    """Warehouse for ``namespace`` under the session's configured root.

    Intermediate tables that only cut lineage go under the session's
    checkpoint folder when one is configured.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        base = spark.conf.get("spark.sql.warehouse.dir")
        root = base.rstrip("/") + "/aerolake"
    ns = namespace.strip("/")
    checkpoints = checkpoint_root(spark)
    scratch = f"{checkpoints.rstrip('/')}/aerolake/{ns}" if checkpoints else None
    return Warehouse(spark, f"{root.rstrip('/')}/{ns}", scratch)


class Warehouse:
    """A folder of Parquet tables written by the jobs."""

    def __init__(self, spark: SparkSession, root: str, scratch_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.scratch_root = (scratch_root or f"{self.root}/_scratch").rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                placed: bool = False) -> DataFrame:
        """Replace the whole table with ``df`` and return the stored rows.

        ``df`` must not read the table it replaces; use :meth:`rewrite` then.
        ``placed`` says that rows of one partition are in one task already.
        """
        writer = (df if placed else _clustered(df, partition_by)).write.mode("overwrite")
        if partition_by:
            # Whole-table replacement even when the session defaults to dynamic overwrite.
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read_as(name, df)

    def read_as(self, name: str, like: DataFrame) -> DataFrame:
        """Read a table back with the schema and column order of ``like``."""
        return self.spark.read.schema(like.schema).parquet(self.path(name)).select(*like.columns)

    def rewrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                only_touched_partitions: bool = False) -> DataFrame:
        """Replace a table with contents that may be computed from itself.

        With ``only_touched_partitions`` only the partitions present in ``df``
        are replaced and all others stay as they are. Spark puts them in place
        once all are written, so they are written once. A whole table lands
        in a staging folder first; only then is it overwritten from there.
        """
        if partition_by and only_touched_partitions:
            (_clustered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*partition_by).parquet(self.path(name)))
            return self.read_as(name, df)
        staging = f"{self.scratch_root}/_staging/{name}-{uuid.uuid4().hex}"
        writer = _clustered(df, partition_by).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        staged = self.spark.read.schema(df.schema).parquet(staging)
        out = staged.write.mode("overwrite")
        if partition_by:
            out = out.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
        out.parquet(self.path(name))
        _delete_own(self.spark, staging)
        return self.read_as(name, df)

    @contextmanager
    def scratch(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Give a function that stores an intermediate result and reads it back,
        cutting its lineage. What it stored is removed when the block ends."""
        folder = f"{self.scratch_root}/work-{uuid.uuid4().hex}"

        def keep(df: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            df.write.parquet(path)
            return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

        try:
            yield keep
        finally:
            _delete_own(self.spark, folder)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        writer = _clustered(df, partition_by).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        return self.read_as(name, df)
