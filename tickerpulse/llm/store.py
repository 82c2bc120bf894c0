"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.session import new_run_dir

#: Lists that each take down the folders written since they were added.
_watched: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so neither a second
    use nor a lost executor repeats the work, and Spark knows the table's real size. The
    shuffle files behind the table are given free, which would otherwise pile up on the disks.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    for paths in _watched:
        paths.append(path)
    df.sparkSession._jvm.System.gc()  # Spark removes shuffle files once the driver has dropped their plan
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove the tables that ``stored`` wrote while it was made."""
    _watched.append(paths := [])
    try:
        result = make()
        inner = list(paths)
        result = stored(result, name)
    finally:
        _watched.pop()
    for path in inner:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
        for others in _watched:
            others.remove(path)
    return result


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the corpus folder, in whatever store it lies."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
