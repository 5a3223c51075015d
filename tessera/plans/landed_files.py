"""Full reloads of staging tables from landed files.

Every load replaces its staging tables, so that a repeated load gives the same rows. Files
are read with declared schemas; their number, order and layout don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sinks.tables import write_full_refresh
from tessera.sources import schemas
from tessera.sources.readers import parse_decimal_comma, read_csv, read_delimited_lines, read_json_pages


def _reload(rows: DataFrame, path: str) -> DataFrame:
    write_full_refresh(rows, path)
    return rows.sparkSession.read.parquet(path)


def load_community_files(spark: SparkSession, log_files: str, dialog_files: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Reload the staged membership log and messages from comma-separated files, as received."""
    log = _reload(read_csv(spark, log_files, schemas.GROUP_LOG), f"{root}/stg_group_log")
    return log, _reload(read_csv(spark, dialog_files, schemas.GROUP_DIALOGS), f"{root}/stg_group_dialogs")


def load_delivery_pages(spark: SparkSession, courier_pages: str, delivery_pages: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Reload the staged courier and delivery listings from JSON pages; repeated records stay repeated."""
    couriers = _reload(read_json_pages(spark, courier_pages, schemas.COURIERS), f"{root}/stg_deliverysystem_couriers")
    return couriers, _reload(read_json_pages(spark, delivery_pages, schemas.COURIER_DELIVERIES),
                             f"{root}/stg_deliverysystem_deliveries")


def load_city_file(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Reload the city centres from their semicolon-separated file, coordinates as numbers in degrees."""
    rows = read_delimited_lines(spark, path, schemas.GEO_CITIES)
    return _reload(rows.select("id", "city", parse_decimal_comma("lat").alias("lat"), parse_decimal_comma("lng").alias("lng"),
                               "timezone"), f"{root}/cities")
