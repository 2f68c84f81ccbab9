"""Intermediate tables in the cluster's shared folder.

A job that reads an intermediate result more than once, or loops over it, writes
it as Parquet under `spark.checkpoint.dir` and reads it back.  That cuts the
lineage, and the rows survive lost executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martlet.sources.sinks import shared_dir


class Scratch:
    """Tables of one job, in a folder of its own that nobody else writes to.

    `drop` removes a table once nothing reads it any more.  Tables behind a
    returned (lazy) DataFrame have to stay; they lie under `llm-scratch` in the
    shared folder and can be removed when the job's result has been written.
    """

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/llm-scratch/{job}-{uuid.uuid4().hex}"
        self._made: dict[str, str] = {}

    def table(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
            conf = self.spark._jsc.hadoopConfiguration()
            path.getFileSystem(conf).delete(path, True)
