"""Find benchmark passages in a corpus, also where single words were changed.

Spaced seeds hash the words at fixed places of a window and skip the others,
so a substituted word at a skipped place does not hide the passage. Every hit
names a document position and an item position; the two texts are then laid
side by side at that offset and compared word by word. Items too short for a
window are found by a hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import code_arrays, documents, free_name, map_batches, run_hashes, word_codes

# Places of a window that count, one tuple per seed.
SEEDS = ((0, 1, 3, 4, 6, 7), (0, 1, 2, 5, 7, 8), (0, 2, 3, 4, 7, 9), (0, 1, 3, 7, 8, 9))
FOUND_NAMES = ["doc_id", "item_id", "doc_start", "item_start", "length", "matched"]
FOUND = ", ".join(f"{name} long" for name in FOUND_NAMES)


# Items of fewer words than a window and the ones around it need are searched word for word.
SEED_WORDS = 10


def seeds_of(size: int) -> list[tuple[int, ...]]:
    """Places to hash in an item of ``size`` words: all of them, if it is short."""
    return list(SEEDS) if size >= SEED_WORDS else [tuple(range(size))]


class ItemIndex:
    """Seed hashes of a block of items, sorted for lookup."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        self.seeds = sorted({places for _, codes in items for places in seeds_of(len(codes))})
        hashes, owners, starts = [], [], []
        for number, (_, codes) in enumerate(items):
            for places in seeds_of(len(codes)):
                found = run_hashes(codes, places, self.seeds.index(places))
                hashes.append(found)
                owners.append(np.full(len(found), number))
                starts.append(np.arange(len(found)))
        joined = np.concatenate(hashes or [np.empty(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate(owners or [np.empty(0, int)])[order]
        self.starts = np.concatenate(starts or [np.empty(0, int)])[order]
        # A bit per value of the top 22 bits rules out most windows before the search.
        self.present = np.zeros(1 << 22, bool)
        self.present[self.hashes >> np.uint64(42)] = True

    def offsets(self, codes: np.ndarray) -> set[tuple[int, int]]:
        """(item number, document position minus item position) of every seed hit."""
        found = set()
        for salt, places in enumerate(self.seeds):
            hashes = run_hashes(codes, places, salt)
            at = np.flatnonzero(self.present[hashes >> np.uint64(42)])
            first = np.searchsorted(self.hashes, hashes[at], "left")
            last = np.searchsorted(self.hashes, hashes[at], "right")
            for position, low, high in zip(at[last > first], first[last > first], last[last > first]):
                found.update(zip(self.owners[low:high].tolist(), (position - self.starts[low:high]).tolist()))
        return found


def longest_stretch(codes: np.ndarray, item: np.ndarray, offset: int, identity: float) -> tuple[int, int, int]:
    """(item start, length, matched words) of the longest stretch at one offset with a share of ``identity`` equal words.

    With ``1 - identity`` for a match and ``-identity`` for a mismatch, that is the longest
    stretch whose sum is zero or more: for every start the last place whose running total is not below the start's.
    """
    low, high = max(0, -offset), min(len(item), len(codes) - offset)
    if high <= low:
        return 0, 0, 0
    same = codes[low + offset:high + offset] == item[low:high]
    total = np.concatenate([[0.0], np.cumsum(same - identity)]) + 1e-9 * np.arange(high - low + 1)
    # From right to left the greatest total so far only grows, so that it can be searched.
    greatest = np.maximum.accumulate(total[::-1])
    last = high - low - np.searchsorted(greatest, total, "left")
    start = int(np.argmax(last - np.arange(len(total))))
    end = int(last[start])
    return low + start, end - start, int(same[start:end].sum())


def passages(index: ItemIndex, codes: np.ndarray, identity: float, overlap_words: int) -> dict[int, tuple]:
    """Per item found in a document: (matched words, document start, item start, length) of its best stretch."""
    best: dict[int, tuple] = {}
    for number, offset in sorted(index.offsets(codes)):
        item_id, item = index.items[number]
        start, length, matched = longest_stretch(codes, item, offset, identity)
        if length >= min(overlap_words, len(item)) and (matched == length or len(item) >= SEED_WORDS) and matched > best.get(item_id, (0,))[0]:
            best[item_id] = (matched, start + offset, start, length)
    return best


def item_blocks(benchmark: DataFrame, min_words: int, block_words: int) -> Iterator[ItemIndex]:
    """The items in indexed blocks of about ``block_words`` words, streamed partition by partition."""
    block, size = [], 0
    items = (benchmark.where("item_id is not null").select("item_id", word_codes(F.col("text")).alias("codes"))
             .where(F.size("codes") >= min_words).distinct())
    for item_id, codes in items.toLocalIterator():
        block.append((item_id, np.array(codes, np.int64).view(np.uint64)))
        size += len(codes)
        if size >= block_words:
            yield ItemIndex(block)
            block, size = [], 0
    if block:
        yield ItemIndex(block)


def find_passages(docs: DataFrame, benchmark: DataFrame, identity: float = 0.8, overlap_words: int = 13,
                  min_words: int = 5, block_words: int = 500_000) -> DataFrame:
    """One row per document and benchmark item found in it (``FOUND``); positions count words.

    An item is found when a stretch of at least ``overlap_words`` words (the
    whole item, if shorter) has a share of ``identity`` or more equal words. Items of
    fewer than ten words have to stand word for word, and those of fewer than ``min_words``, which stand in
    any text by chance, take no part. Null and empty texts match nothing. Repeated documents are each reported;
    an empty table gives an empty result.

    The items go to the tasks in blocks of bounded size, with one pass over the
    documents per block, so the documents are never shuffled.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), word_codes(F.col("text")).alias("codes"))
    found = spark.createDataFrame([], FOUND)
    for index in item_blocks(benchmark, min_words, block_words):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(doc_id, item_id, doc_start, item_start, length, matched)
                        for doc_id, codes in zip(batch["doc_id"].to_pylist(), code_arrays(batch["codes"]))
                        for item_id, (matched, doc_start, item_start, length)
                        in passages(shared.value, codes, identity, overlap_words).items()]
                columns = zip(*hits) if hits else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=FOUND_NAMES)

        found = found.unionByName(map_batches(rows, search, FOUND))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, identity: float = 0.8, overlap_words: int = 13,
                  min_words: int = 5, block_words: int = 500_000) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see ``find_passages``."""
    codes = free_name(docs, "codes")
    kept = docs
    for index in item_blocks(benchmark, min_words, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [not passages(shared.value, c, identity, overlap_words) for c in code_arrays(batch[codes])]
                yield batch.filter(pa.array(keep, pa.bool_())).drop_columns([codes])

        kept = map_batches(kept.withColumn(codes, word_codes(F.col("text"))), clean, docs.schema)
    return kept


def benchmark_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, with the place and length of each passage."""
    return find_passages(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
