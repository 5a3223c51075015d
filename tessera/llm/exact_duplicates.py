"""Exact copies of texts, with frequent texts taken out before the shuffle.

Texts are equal if they are the same after every run of white space became one
space; a SHA-256 digest stands for the text. A Misra-Gries summary of every partition
names all digests that hold a fair share of the rows. Their winners are counted exactly and
broadcast, so that a text with a third of all rows is settled where its rows lie.
The other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents, free_name
from tessera.session import materialize

# Every digest with more than 2 / COUNTERS of all rows is found; at most COUNTERS of them are broadcast.
COUNTERS = 2048


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with single spaces, as 32 bytes; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def misra_gries(keys: np.ndarray, counts: np.ndarray, counters: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge counts by key and lower them all until at most ``counters`` are above zero.

    A key loses at most ``sum(counts) / (counters + 1)`` over any number of merges.
    """
    keys, place = np.unique(keys, return_inverse=True)
    merged = np.zeros(len(keys), np.int64)
    np.add.at(merged, place, counts)
    if len(keys) > counters:
        merged -= np.partition(merged, -counters - 1)[-counters - 1]
    return keys[merged > 0], merged[merged > 0]


def frequent_keys(digests: DataFrame, counters: int) -> DataFrame:
    """``key``: hashes of at most ``counters`` digests, among them all with over ``2 / counters`` of the rows."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = counts = np.empty(0, np.int64)
        for batch in batches:
            found = batch["key"].to_numpy()
            keys, counts = misra_gries(np.concatenate([keys, found]),
                                       np.concatenate([counts, np.ones(len(found), np.int64)]), counters)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "least"])

    summaries = digests.select(F.xxhash64("digest").alias("key")).mapInArrow(summarise, "key long, least long")
    return summaries.groupBy("key").agg(F.sum("least").alias("least")).where(F.col("least") * counters >= digests.count()).select("key")


def winners(digests: DataFrame) -> DataFrame:
    """``digest, winner, group_size``: the smallest place of every digest and its number of rows."""
    return digests.groupBy("digest").agg(F.min("place").alias("winner"), F.count("*").alias("group_size"))


def frequent_winners(digests: DataFrame, counters: int) -> DataFrame:
    """The exact ``winners`` of the frequent digests: a table of bounded size."""
    keys = F.broadcast(frequent_keys(digests, counters))
    return materialize(winners(digests.withColumn("key", F.xxhash64("digest")).join(keys, "key", "left_semi")))


def place(doc_id: str = "doc_id") -> Column:
    """Sort key of a document: ids ascending, null last."""
    return F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("doc_id"))


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Of equal texts the row with the smallest ``doc_id`` stays; a row without id stays
    only if none has one (``keep_id`` is null then). Of rows that repeat the text and the
    id, one stays. Null and empty texts are equal. An empty table gives an empty result.
    """
    digests = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                                      F.monotonically_increasing_id().alias("row"))
                          .select("digest", F.struct(place().alias("doc"), "row").alias("place")))
    frequent = F.broadcast(frequent_winners(digests, counters))
    others = digests.join(frequent, "digest", "left_anti")
    settled = digests.join(frequent, "digest").unionByName(others.join(winners(others), "digest"))
    return settled.select(F.col("place.doc.doc_id").alias("doc_id"), F.col("winner.doc.doc_id").alias("keep_id"), "group_size",
                          (F.col("place.row") == F.col("winner.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row of each group of equal texts, with all its columns; which one, ``exact_copies`` says.

    Copies of frequent texts are dropped before any text is shuffled.
    """
    digest, at, winner = (free_name(docs, name) for name in ("digest", "place", "winner"))
    digests = materialize(docs.select(text_digest(F.col("text")).alias("digest"), place().alias("place")))
    frequent = frequent_winners(digests, counters).select(F.col("digest").alias(digest), F.col("winner").alias(winner))
    others = winners(digests).select(F.col("digest").alias(digest), F.col("winner").alias(at))
    rows = docs.withColumn(digest, text_digest(F.col("text"))).withColumn(at, place())
    left = rows.join(F.broadcast(frequent), digest, "left").where(F.col(winner).isNull() | (F.col(winner) == F.col(at)))
    return left.join(others, [digest, at], "left_semi").dropDuplicates([digest]).select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The copy that stays and the group size of every document."""
    return exact_copies(documents(spark, root))
