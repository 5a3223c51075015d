"""Tables that keep the rows of every load in a partition of its own.

A load writes to ``batch=<n>`` and replaces only that partition, so a load that is
repeated after a stop never doubles rows. What a key holds now is found when reading:
``resolve`` reduces the rows of all batches to one row per key (the latest one, a sum of
counts). A load that depends on earlier ones reads them with ``before``, and so
gives the same rows each time it is repeated. Cursors are maxima of stored columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.latest import latest_per_key
from tessera.operators.merge import without_keys_of
from tessera.sinks.tables import finished_batches, path_exists


class BatchTable:
    """Rows of ``schema`` under ``path``, one partition per load; see the module's description."""

    def __init__(self, spark: SparkSession, path: str, schema: str,
                 resolve: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.resolve = resolve

    def rows(self, before: int | None = None) -> DataFrame:
        """All stored rows with their ``batch``; with ``before`` only those of earlier batches."""
        schema = f"{self.schema}, batch BIGINT"
        if not path_exists(self.spark, self.path):
            # The limit tells the optimizer that there are no rows, so that joins with them fall away.
            return self.spark.createDataFrame([], schema).limit(0)
        stored = self.spark.read.schema(schema).parquet(self.path)
        return stored if before is None else stored.where(F.col("batch") < before)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as they stand now, or stood before a batch."""
        rows = self.rows(before)
        now = (rows if self.resolve is None else self.resolve(rows)).drop("batch")
        return now.select(*[c for c in rows.columns if c in now.columns])

    def last_batch(self) -> int:
        """The number of the last batch that was written whole, with or without rows; -1 before any."""
        return max(finished_batches(self.spark, self.path), default=-1)

    def write(self, rows: DataFrame, batch: int) -> None:
        """Store ``rows`` as batch number ``batch``, in place of what an earlier try left there."""
        columns = self.rows().drop("batch").columns
        rows.select(*columns).write.mode("overwrite").parquet(f"{self.path}/batch={batch}")

    def insert(self, rows: DataFrame, keys: list[str], batch: int) -> None:
        """Store the rows whose key no earlier batch has, one per key."""
        self.write(without_keys_of(rows, self.rows(batch), keys).dropDuplicates(keys), batch)


class KeyedTable(BatchTable):
    """A batch table with one row per key, of which loads store only changes.

    ``present`` is false in rows that say that a key was removed. ``read`` gives the row of the newest
    batch per key, unless that batch removed it.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        super().__init__(spark, path, f"{schema}, present BOOLEAN", lambda rows: latest_per_key(
            rows, keys, ["batch", "present"]).where("present").drop("present"))
        self.keys = keys

    def replace(self, rows: DataFrame, batch: int, gone: DataFrame | None = None) -> None:
        """Store ``rows``, and the removal of the keys in ``gone`` that have no such row, as batch number ``batch``."""
        stored = rows.withColumn("present", F.lit(True))
        if gone is not None:
            removed = gone.select(*self.keys).distinct().withColumn("present", F.lit(False))
            stored = stored.unionByName(removed, allowMissingColumns=True)
        self.write(stored, batch)

    def removed(self, batch: int) -> DataFrame:
        """The keys that a batch removed."""
        rows = self.rows().where(F.col("batch") == batch)
        return rows.groupBy(*self.keys).agg(F.max("present").alias("present")).where("not present").select(*self.keys)


class StagedTable(BatchTable):
    """Rows copied from a source in the order of column ``cursor``; ``read`` gives the latest by ``order`` per key.

    The greatest stored value of each ``workflow`` is where its next run starts.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str], order: list[str],
                 workflow: Column, cursor: str = "update_ts"):
        super().__init__(spark, path, schema, lambda rows: latest_per_key(rows, keys, order))
        self.workflow, self.cursor = workflow, cursor

    def state(self) -> dict:
        """The cursor of each workflow; a batch whose write did not finish does not count."""
        rows = self.rows(before=self.last_batch() + 1)
        return dict(rows.groupBy(self.workflow.alias("workflow")).agg(F.max(self.cursor)).collect())

    def add(self, rows: DataFrame) -> None:
        """Store the latest of ``rows`` per key as the next batch."""
        self.write(self.resolve(rows), self.last_batch() + 1)


def latest_batch_rows(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """A ``resolve`` that keeps, per key, the row of the newest batch."""
    return lambda rows: latest_per_key(rows, keys, ["batch"])


def newest_batch(rows: DataFrame) -> DataFrame:
    """A ``resolve`` for tables that every load writes anew: the rows of the newest batch that has any."""
    return rows.join(rows.agg(F.max("batch").alias("batch")), "batch", "left_semi")


def copy_by_id(source: DataFrame, table: BatchTable, batch_size: int) -> None:
    """Copy the source rows with an ``id`` above the greatest stored one, at most ``batch_size`` at a time.

    Rows that share an id stay in one batch and leave one row. The stored rows are the
    cursor, so rows and cursor change together; without new rows nothing is written.
    """
    while True:
        stored = table.rows()
        state = stored.agg(F.max("id").alias("id"), F.max("batch").alias("batch")).first()
        cursor, batch = (-1, 0) if state["id"] is None else (state["id"], state["batch"] + 1)
        new = source.where(F.col("id") > cursor)
        last = new.select("id").orderBy("id").limit(batch_size).agg(F.max("id")).first()[0]
        if last is None:
            return
        columns = [c for c in source.columns if c != "id"]
        table.write(latest_per_key(new.where(F.col("id") <= last), ["id"], columns), batch)
