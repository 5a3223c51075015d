"""Readers for raw inputs, each with a declared schema.

Parquet reads go through ``spark.read`` so Catalyst can prune columns and push
filters into the scan; nothing here collects rows to the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sinks.files import CSV_FORMAT, MICROSECONDS
from tessera.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read one raw Parquet table ``<root>/<name>.parquet`` with its declared schema."""
    schema = schema or schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_partitioned_parquet(spark: SparkSession, path: str, schema: StructType,
                             base_path: str | None = None) -> DataFrame:
    """Hive-partitioned Parquet (``key=value`` folders); partition filters prune folders."""
    reader = spark.read.schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Comma-separated files with a header, as ``write_csv`` leaves them.

    An empty field is NULL and ``""`` an empty text. Spark tells them apart only if NULL has a
    mark of its own, so each read makes up one that no text can hold by chance.
    """
    return (spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True).option("lineSep", "\n")
            .option("nullValue", uuid.uuid4().hex).option("emptyValue", "").csv(path))


def read_delimited_lines(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";") -> DataFrame:
    """Delimited text with a header and one record per line, which ends in a carriage return, a line feed or both."""
    return (spark.read.schema(schema).option("header", True).option("sep", sep).option("escape", '"').csv(path))


def read_json_pages(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Landed pages as rows: each file is one JSON array, over any number of lines."""
    return (spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST")
            .option("timestampNTZFormat", MICROSECONDS).json(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A database table; with a partition column the read is split into parallel range scans."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", num_partitions or 8))
    return reader.load()


def parse_decimal_comma(col: str):
    """Degrees written with a decimal comma (``52,3711``) as a double."""
    return F.regexp_replace(F.trim(F.col(col)), ",", ".").cast("double")
