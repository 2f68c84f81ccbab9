"""Where and how the jobs write.

Tables go under the cluster's shared checkpoint folder (`spark.checkpoint.dir`),
read from the session, unless the caller names a folder.  Writes replace exactly
the partitions they produce (dynamic partition overwrite), so recomputing one
window leaves every other date untouched, and re-running a job after a failure
writes the same result.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Only a local session without the setting gets a folder of its own (and the
    setting is then applied to its context); a cluster session must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    key = id(spark.sparkContext)
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="martlet-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_FALLBACK[key], "checkpoints"))
    return _LOCAL_FALLBACK[key]


def table_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return f"{(root or shared_dir(spark)).rstrip('/')}/martlet/{name}"


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...], rebalance: bool = True
) -> None:
    """Write `df` as Parquet partitioned by `partition_by`, replacing only the
    partitions present in `df`.

    The rows are first rebalanced on the partition columns: adaptive execution
    then gives each partition value a few evenly sized files (splitting a hot
    date, merging small ones) instead of one small file per task and value.  Rows that
    all go to one partition need no `rebalance`: each task writes what it read.
    """
    (
        (df.hint("rebalance", *partition_by) if rebalance else df)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition(df: DataFrame, path: str, column: str, value: object, partition_by: tuple[str, ...] = ()) -> None:
    """Write `df` as the whole partition `column=value` of the table at `path`; what
    it held before goes, also where `df` has no rows for it."""
    (
        df.drop(column)
        .hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .parquet(f"{path}/{column}={value}")
    )


def empty_partitions(df: DataFrame, path: str, columns: tuple[str, str], values: list[tuple]) -> None:
    """Leave no rows in these partitions, each a pair of values of `columns`, of the
    table at `path`; `df` gives the table's columns."""
    for outer, inner in values:
        replace_partition(df.drop(columns[0]).limit(0), f"{path}/{columns[0]}={outer}", columns[1], inner)


def write_mart(report: DataFrame, path: str) -> None:
    """Write a daily report partitioned by `event_date_local`, replacing exactly its dates."""
    replace_partitions(report, path, ["event_date_local"])
