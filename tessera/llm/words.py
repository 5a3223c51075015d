"""Texts as arrays of word codes, and hashes of word runs.

A word is a run of letters and digits in lower case; its code is a 64-bit hash.
The JVM splits and hashes, so Python tasks receive plain number arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys of at most this many rows (32 MB) are sent to all tasks; more keys are joined by a shuffle.
BROADCAST_ROWS = 4_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def words(text: Column) -> Column:
    """The lower-case words of a text; an empty array for a text that is null or has none."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(found, lambda w: w != "")


def word_codes(text: Column) -> Column:
    """``array<bigint>`` of the hashes of a text's words, in text order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def code_arrays(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The rows of a ``word_codes`` column as unsigned arrays, without copying."""
    values = column.values.to_numpy(zero_copy_only=False).view(np.uint64)
    offsets = column.offsets.to_numpy()
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield values[start:end]


def map_batches(frame: DataFrame, function: Callable, schema) -> DataFrame:
    """``mapInArrow`` in batches of few rows.

    Texts differ in length by orders of magnitude, and Spark's usual 10,000 rows
    of them, held by the JVM and by Python, can exceed an executor's memory. The
    setting stays on the session, as Spark reads it when the plan runs.
    """
    frame.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    return frame.mapInArrow(function, schema)


def free_name(frame: DataFrame, wanted: str) -> str:
    """A column name that the frame does not use yet, in any case."""
    taken = {c.lower() for c in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def small_broadcast(keys: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``keys``, marked for a broadcast if their number, counted here, is at most ``most``."""
    return F.broadcast(keys) if keys.count() <= most else keys


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def run_hashes(codes: np.ndarray, places: tuple[int, ...], salt: int = 0) -> np.ndarray:
    """One hash per start position of the words at ``places`` after it.

    ``places`` are offsets from the start, such as (0, 1, 2, 3, 4) for five
    adjacent words; gaps between them are positions whose word does not matter.
    """
    count = len(codes) - places[-1]
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, salt, np.uint64)
    for place in places:
        total = (total + codes[place:place + count]) * _MULTIPLIER
    return mix(total)
