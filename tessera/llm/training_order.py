"""Token ids as fixed-stride binary shards in training order.

Documents are tokenised, joined with an end mark and cut into sequences of one
length. A keyed Feistel permutation gives each sequence its global slot, so the
order is random yet computed from the number alone. A shard holds a range of slots
in order: a reader goes through the files front to back, and resumes at slot
``n`` by seeking to ``n % records_per_shard`` strides in shard
``n // records_per_shard``.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents, map_batches, mix
from tessera.session import materialize, new_run_root

# How the vocabulary's byte-pair encoding splits a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = 50256


def permute(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """Send each of 0..total-1 to its own slot in the same range.

    Four Feistel rounds permute the next larger power of four; a result outside the
    range goes through them again until it falls inside (cycle-walking).
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots = np.asarray(numbers).astype(np.uint64)
    outside = np.ones(len(slots), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for number in range(4):
            salt = mix(np.array([key * 4 + number + 1], np.uint64))
            left, right = right, left ^ (mix(right + salt) >> np.uint64(17) & mask)
        slots[outside] = left << half | right
        outside = slots >= total
    return slots.astype(np.int64)


class Encoder:
    """A byte-pair vocabulary, from lines of a base64 piece and its rank."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})

    def count(self, text: str) -> int:
        return len(self._bpe.encode_ordinary(text))

    def encode(self, text: str) -> bytes:
        """Little-endian 16-bit token ids."""
        return np.array(self._bpe.encode_ordinary(text), "<u2").tobytes()


@dataclass(frozen=True)
class Layout:
    """What a reader has to know of a set of shards."""

    sequences: int
    length: int
    records_per_shard: int
    key: int

    @property
    def record(self) -> np.dtype:
        """One record of a shard file, for ``numpy.memmap``: the token ids and a line feed."""
        return np.dtype([("tokens", "<u2", (self.length,)), ("end", "u1")])

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return permute(numbers, self.sequences, self.key)


_encoders: dict[int, Encoder] = {}


def _encoder(ranks) -> Encoder:
    """One encoder per worker process and vocabulary, kept across tasks."""
    if ranks.id not in _encoders:
        _encoders.clear()
        _encoders[ranks.id] = Encoder(ranks.value)
    return _encoders[ranks.id]


class _Shared:
    """A broadcast value with a stable id that survives the trip to the workers."""

    def __init__(self, spark: SparkSession, value: bytes):
        self._broadcast = spark.sparkContext.broadcast(value)
        self.id = hash(value)

    @property
    def value(self) -> bytes:
        return self._broadcast.value


def _index(docs: DataFrame, ranks: _Shared) -> DataFrame:
    """``doc_id, part, start, tokens``: where each document stands in the token stream of its partition."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, part = _encoder(ranks), 0, TaskContext.get().partitionId()
        for batch in batches:
            tokens = np.array([encoder.count(text.as_py()) for text in batch["text"]], np.int64)
            ends = start + np.cumsum(tokens + 1)
            starts = ends - tokens - 1
            start = int(ends[-1]) if len(ends) else start
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.full(len(tokens), part), pa.int32()),
                                              pa.array(starts), pa.array(tokens)],
                                             names=["doc_id", "part", "start", "tokens"])

    return map_batches(docs, measure, "doc_id long, part int, start long, tokens long")


def write_training_shards(docs: DataFrame, target: str, vocabulary: str, length: int = 2048,
                          records_per_shard: int = 16_384, key: int = 1) -> DataFrame:
    """Write the shards under ``target`` and return where each document went.

    The result has a row per document and sequence that holds part of it:
    ``doc_id, part_no, slot, shard, record, start, tokens`` - the part's number
    within the document, its slot, shard file and record there, and its first
    token and token count within the record. An end mark follows each document and
    fills up the last sequence of an input partition. Null texts count as empty;
    an empty document has one row with no tokens.

    ``docs`` has to be a table as read from storage: the texts are encoded once to
    count and once to write, which keeps token ids out of intermediate files, and
    both passes need the same partitions. A difference stops the job.

    ``target/shards`` holds one file per shard, in order; ``target/layout`` the
    fields of ``Layout``. Records end in a line feed, so Spark's text writer, with
    its commit protocol for lost executors, writes them.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        ranks = _Shared(spark, file.read())
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    index = materialize(_index(texts, ranks))
    lengths = {r[0]: r[1] for r in index.groupBy("part").agg(F.max(F.col("start") + F.col("tokens") + 1)).collect()}
    first, sequences = {}, 0
    for part in sorted(lengths):
        first[part] = sequences
        sequences += -(-lengths[part] // length)
    layout = Layout(sequences, length, records_per_shard, key)
    plan = spark.sparkContext.broadcast((first, lengths))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(ranks), TaskContext.get().partitionId()
        starts, counts = plan.value
        number, written, rest, end = starts.get(part, 0), 0, b"", np.array([END_OF_TEXT], "<u2").tobytes()

        def records(data: bytes) -> pa.RecordBatch:
            nonlocal number
            found = [data[i:i + 2 * length] for i in range(0, len(data), 2 * length)]
            slots = layout.slots(np.arange(number, number + len(found)))
            number += len(found)
            return pa.RecordBatch.from_arrays([pa.array(slots), pa.array(found, pa.binary())], names=["slot", "record"])

        for batch in batches:
            data = b"".join([rest, *(encoder.encode(text.as_py()) + end for text in batch["text"])])
            written += len(data) - len(rest)
            whole = len(data) // (2 * length) * 2 * length
            rest = data[whole:]
            yield records(data[:whole])
        if written != 2 * counts.get(part, 0):
            raise RuntimeError("the input's partitions changed between the passes; read it from a stored table")
        if rest:
            yield records(rest + end * (length - len(rest) // 2))

    shards = max(1, -(-sequences // records_per_shard))
    shard = F.floor(F.col("slot") / records_per_shard).cast("int")
    (map_batches(texts, cut, "slot long, record binary").repartitionById(shards, shard).sortWithinPartitions("slot")
     .select(F.col("record").cast("string").alias("value")).write.text(f"{target}/shards", lineSep="\n"))
    spark.createDataFrame([(sequences, length, records_per_shard, key)],
                          "sequences long, length int, records_per_shard int, key long").write.parquet(f"{target}/layout")
    return _places(index, first, layout)


def _places(index: DataFrame, first: dict[int, int], layout: Layout) -> DataFrame:
    slot_of = F.pandas_udf(lambda numbers: pd.Series(layout.slots(numbers.to_numpy())), "long")
    begins = index.sparkSession.createDataFrame(list(first.items()), "part int, first long")
    length = F.lit(layout.length)
    at = F.col("at")
    end = F.col("start") + F.col("tokens")
    last = F.greatest(F.col("start"), end - 1)
    return (index.join(begins, "part")
            .withColumn("at", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor(last / length))))
            .withColumn("slot", slot_of(F.col("first") + at))
            .select("doc_id", (at - F.floor(F.col("start") / length)).cast("int").alias("part_no"), "slot",
                    F.floor(F.col("slot") / layout.records_per_shard).cast("int").alias("shard"),
                    (F.col("slot") % layout.records_per_shard).alias("record"),
                    F.greatest(F.col("start") - at * length, F.lit(0)).cast("int").alias("start"),
                    (F.least(end, (at + 1) * length) - F.greatest("start", at * length)).cast("int").alias("tokens")))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def training_order_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write all documents as shards in training order and return where each one went."""
    return write_training_shards(documents(spark, root), target or new_run_root(spark, "training-order"),
                                 default_vocabulary())
