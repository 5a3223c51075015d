"""Table sinks on Parquet: full refresh, append and replaced partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the path's file system."""
    fs = _Fs(spark, path)
    return fs.exists(fs._path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file rather than a folder."""
    fs = _Fs(spark, path)
    return fs.exists(fs._path) and bool(fs._fs.getFileStatus(fs._path).isFile())


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or an empty frame of ``schema`` before its first write."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def write_full_refresh(df: DataFrame, path: str) -> None:
    """Empty and reload a table (TRUNCATE + INSERT)."""
    df.write.mode("overwrite").parquet(path)


def write_append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str],
                     sort_within: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are clustered by the partition columns and rebalanced by size: a small
    partition gets one file, and a large day is split over as many tasks as it needs.
    """
    out = df.hint("rebalance", *partition_cols)
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_partition(df: DataFrame, path: str, column: str, value) -> None:
    """Replace one partition of a table by ``df``, also if that has no rows."""
    (df.drop(column).hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .parquet(f"{path}/{column}={value}"))


def partition_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """Folder names of a table partitioned by two columns; none before its first write."""
    fs = _Fs(spark, path)
    return [(outer, inner) for outer in fs.list_names(fs._path) if "=" in outer
            for inner in fs.list_names(fs.child(outer)) if "=" in inner]


def finished_batches(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the ``batch=<n>`` folders whose write has finished, in order."""
    fs = _Fs(spark, path)
    names = [n for n in fs.list_names(fs._path) if n.startswith("batch=") and fs.exists(fs.child(f"{n}/_SUCCESS"))]
    return sorted(int(n.split("=")[1]) for n in names)


class _Fs:
    """Thin access to the Hadoop file system behind a path (HDFS, S3A, local)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._path = jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(self._path, name)

    def exists(self, p) -> bool:
        return bool(self._fs.exists(p))

    def list_names(self, p) -> list[str]:
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]
