"""Replacing stored rows without a moment in which they are gone.

Every replacement is written to a new folder ``run=<n>`` of its table.  Readers take the
newest run that Spark marked as complete, so a job that fails while it writes leaves the
rows before it readable, and a reader never sees half of a run.  Earlier runs stay until
they are removed by whoever looks after the storage.  One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPLETE = "_SUCCESS"


def _entries(spark: SparkSession, path: str, pattern: str) -> list:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, pattern)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(p)
    return [s.getPath() for s in found or []]


def _run_number(folder) -> int:
    return int(folder.getName().removeprefix("run="))


def _complete_runs(spark: SparkSession, path: str) -> dict[int, list[str]]:
    """What lies in the folder of each complete run, oldest run first."""
    runs: dict[int, list[str]] = {}
    for entry in _entries(spark, path, "run=*/*"):
        runs.setdefault(_run_number(entry.getParent()), []).append(entry.getName())
    return {n: runs[n] for n in sorted(runs) if COMPLETE in runs[n]}


def complete_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of all folders ``<name>=<n>`` under ``path`` that Spark marked as complete, ascending."""
    return sorted(int(p.getParent().getName().partition("=")[2]) for p in _entries(spark, path, f"{name}=*/{COMPLETE}"))


def write_run(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Store ``rows`` as the newest run of the table at ``path``."""
    taken = [_run_number(p) for p in _entries(rows.sparkSession, path, "run=*")]
    rows.write.partitionBy(*partition_by).parquet(f"{path}/run={max(taken, default=0) + 1}")


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest complete run; no rows before the first."""
    runs = _complete_runs(spark, path)
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/run={max(runs)}")


def newest_runs(spark: SparkSession, path: str, part: str) -> dict[str, int]:
    """The number of the newest complete run that has each value of the partition column ``part``."""
    newest = {}
    for n, names in _complete_runs(spark, path).items():
        newest |= {name.removeprefix(part + "="): n for name in names if name.startswith(part + "=")}
    return newest


def partition_folders(spark: SparkSession, path: str, part: str) -> dict[str, str]:
    """The newest complete folder of each value of the partition column ``part``."""
    return {value: f"{path}/run={n}/{part}={value}" for value, n in newest_runs(spark, path, part).items()}


def read_partitions(spark: SparkSession, path: str, folders: dict[str, str], schema: T.StructType) -> DataFrame:
    """The rows of the given partition folders, with the partition column of ``schema``."""
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders.values())
    return rows.select(*schema.fieldNames())
