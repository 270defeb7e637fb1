"""Intermediate tables of one operator, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from aerolake.warehouse import checkpoint_root


class Workspace:
    """A folder of Parquet tables that is removed when the ``with`` block ends.

    The folder lies under ``spark.checkpoint.dir``, which a cluster shares, so a
    lost executor costs only its running tasks. What leaves the block goes
    through :meth:`result`, whose files Spark cleans up itself when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        root = checkpoint_root(spark)
        if not root:
            if not spark.sparkContext.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(root)
        self.path = f"{root.rstrip('/')}/work-{uuid.uuid4().hex}"

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            fs.delete(path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, which cuts its lineage."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def result(self, df: DataFrame) -> DataFrame:
        """A copy of ``df`` that outlives the workspace."""
        return df.checkpoint()
