"""Text files from which every value can be read back: CSV and pages of JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Options that writer and reader of CSV files share. A quote in a text is doubled, so that backslashes are plain text.
CSV_FORMAT = {"header": "true", "quote": '"', "escape": '"', "timestampNTZFormat": MICROSECONDS,
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Comma-separated files with a header; NULL is an empty field, an empty text is ``""``.

    A text may hold line breaks, so that a file can't be split for reading; ``rows_per_file`` bounds its size.
    """
    (df.write.mode("overwrite").options(**CSV_FORMAT).option("nullValue", "").option("emptyValue", '""')
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def write_json_pages(df: DataFrame, path: str, page_size: int = 50) -> None:
    """One file per page, each a JSON array of at most ``page_size`` records; the last page is empty."""
    options = {"timestampNTZFormat": MICROSECONDS, "ignoreNullFields": "false"}
    place = F.monotonically_increasing_id()
    records = df.select(F.to_json(F.struct(*df.columns), options).alias("record"), place.alias("place"))
    # Places count from zero in every partition, whose number stands in the upper bits.
    partition, number = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    pages = (records.groupBy(partition.alias("part"), F.floor(number / page_size).alias("page"))
             .agg(F.concat(F.lit("["), F.array_join(F.collect_list("record"), ", "), F.lit("]")).alias("value")))
    last = df.sparkSession.createDataFrame([("[]",)], "value string")
    pages.select("value").unionByName(last).write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
