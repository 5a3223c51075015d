"""Phrases whose words stand together far more often than chance would have it.

Phrases of up to five words are counted first. Phrases of three words and more are
formed only where every pair of adjacent words is frequent; a bit array of fixed size tells the tasks
which pairs are. It may let rare pairs pass, which costs time and changes no result.

The counts of the frequent phrases are then kept as two sorted streams. In prefix order a phrase
follows the phrases it begins with and precedes its extensions to the right; in suffix order the
same holds for its ends and its extensions to the left. One pass over each stream, holding
one phrase of every length, finds those counts, and a merge join of both streams completes them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import documents, map_batches, mix
from tessera.session import materialize

LONGEST = 5
ROWS_PER_BATCH = 20_000
FILTER_BITS = 1 << 26
COUNTED = "lang string, phrase string, length int, f long"


class Block:
    """The words of some texts as numbers, and which of them follow another in the same piece of text."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        pieces = pc.split_pattern_regex(pc.ascii_lower(texts), r"[.,;:!?\x0A-\x0D]")
        words = pc.split_pattern_regex(pieces.flatten(), r"[\x20\x09]+")
        piece = pc.list_parent_indices(words).to_numpy()
        text = pc.list_parent_indices(pieces).to_numpy()
        tokens = words.flatten()
        filled = pc.not_equal(tokens, "")
        tokens = tokens.filter(filled).dictionary_encode()
        self.piece = piece[filled.to_numpy(zero_copy_only=False)]
        self.vocabulary = tokens.dictionary
        self.words = tokens.indices.to_numpy().astype(np.int64)
        langs = langs.dictionary_encode()
        self.langs = langs.dictionary
        self.lang = langs.indices.to_numpy()[text[self.piece]].astype(np.int64)

    def counted(self, codes: np.ndarray, starts: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
        """The distinct phrases at ``starts`` with their counts; ``codes`` number them."""
        _, first, counts = np.unique(codes, return_index=True, return_counts=True)
        for begin in range(0, len(first), ROWS_PER_BATCH):
            at = starts[first[begin:begin + ROWS_PER_BATCH]]
            parts = [self.vocabulary.take(pa.array(self.words[at + i])) for i in range(length)]
            phrase = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
            yield pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[at])), phrase,
                                              pa.array(np.full(len(at), length, np.int32)), pa.array(counts[begin:begin + ROWS_PER_BATCH])],
                                             names=["lang", "phrase", "length", "f"])

    def pairs(self) -> np.ndarray:
        """Positions of words that are followed by another in the same piece."""
        return np.flatnonzero(self.piece[1:] == self.piece[:-1])


def blocks(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[Block]:
    """The texts of a partition in blocks of about ``block_words`` words."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["text"].nbytes // 6
        if size >= block_words:
            table = pa.Table.from_batches(held).combine_chunks()
            yield Block(table["lang"].chunk(0), table["text"].chunk(0))
            held, size = [], 0
    if size:
        table = pa.Table.from_batches(held).combine_chunks()
        yield Block(table["lang"].chunk(0), table["text"].chunk(0))


def pair_bits(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of the filter that stands for two adjacent words, given 64-bit hashes."""
    return mix(mix(first ^ mix(lang)) + second) % np.uint64(FILTER_BITS)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """A hash of each text that is the same in every task."""
    return np.fromiter((crc32(t.encode()) for t in texts.to_pylist()), np.uint64, len(texts))


def frequent_pairs(counts: DataFrame) -> np.ndarray:
    """The bit array of all counted pairs: at most ``FILTER_BITS / 64`` numbers reach the driver."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pair_bits(*(text_hashes(batch[name]) for name in ("lang", "first", "second")))
            yield pa.RecordBatch.from_arrays([pa.array((bits >> np.uint64(6)).astype(np.int64)),
                                              pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))],
                                             names=["place", "bits"])

    words = F.split("phrase", " ")
    pairs = counts.where("length = 2").select("lang", words[0].alias("first"), words[1].alias("second"))
    found = (pairs.mapInArrow(places, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits"))).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["place"].to_numpy()] = found["bits"].to_numpy()
    return np.unpackbits(bits.view(np.uint8), bitorder="little").view(bool)


def phrase_counts(docs: DataFrame, min_count: int, block_words: int) -> DataFrame:
    """``lang, phrase, length, f``: every phrase of one to five words with ``min_count`` occurrences, words all.

    Single words are kept at any count, as their sum is the number of words.
    """
    def count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, block_words):
            size = len(block.vocabulary) + 1
            single = block.lang * size + block.words
            yield from block.counted(single, np.arange(len(single)), 1)
            starts = block.pairs()
            yield from block.counted(single[starts] * size + block.words[starts + 1], starts, 2)

    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    total = lambda counts: counts.groupBy("lang", "phrase", "length").agg(F.sum("f").alias("f"))
    short = materialize(total(map_batches(texts, count_short, COUNTED)).where((F.col("length") == 1) | (F.col("f") >= min_count)))
    known = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent_pairs(short)))

    def count_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = np.unpackbits(known.value).view(bool)
        for block in blocks(batches, block_words):
            words, langs = text_hashes(block.vocabulary), text_hashes(block.langs)
            starts = block.pairs()
            bits = pair_bits(langs[block.lang[starts]], words[block.words[starts]], words[block.words[starts + 1]])
            starts = starts[passes[bits]]
            is_pair = np.zeros(len(block.words) + 1, bool)
            is_pair[starts] = True
            codes = (block.lang[starts] * len(words) + block.words[starts]) * len(words) + block.words[starts + 1]
            for length in range(3, LONGEST + 1):
                longer = is_pair[starts + length - 2]
                _, codes = np.unique(codes[longer], return_inverse=True)
                starts = starts[longer]
                codes = codes * len(words) + block.words[starts + length - 1]
                yield from block.counted(codes, starts, length)

    long = total(map_batches(texts, count_long, COUNTED)).where(F.col("f") >= min_count)
    return short.unionByName(long)


def stream_counts(counts: DataFrame, forward: bool) -> DataFrame:
    """``lang, phrase, length, f, parts, extended`` from one pass over the phrases in prefix or suffix order.

    ``parts`` holds the counts of the phrase's first (last) word, first two words and so on;
    ``extended`` is the largest count among its extensions by one word after (before) it.
    The phrases that begin (end) with one word pass through one task, which holds five of them.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path: list[list] = []  # The current phrase and all it begins with: lang, words, text, count, extended.
        done: list[tuple] = []

        def close(depth: int) -> None:
            while len(path) > depth:
                lang, _, phrase, f, extended = path.pop()
                done.append((lang, phrase, len(path) + 1, f, [above[3] for above in path], extended))
                if path:
                    path[-1][4] = max(path[-1][4], f)

        def flushed() -> pa.RecordBatch:
            columns = zip(*done) if done else [[]] * 6
            kinds = [pa.string(), pa.string(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                               names=["lang", "phrase", "length", "f", "parts", "extended"])
            done.clear()
            return batch

        for batch in batches:
            for lang, words, phrase, f in zip(*(batch[name].to_pylist() for name in ("lang", "words", "phrase", "f"))):
                depth = len(words) - 1
                close(depth)
                path.append([lang, words, phrase, f, 0])
            yield flushed()
        close(0)
        yield flushed()

    words = F.split("phrase", " ")
    ordered = (counts.select("lang", (words if forward else F.reverse(words)).alias("words"), "phrase", "f")
               .repartition("lang", F.col("words")[0]).sortWithinPartitions("lang", "words"))
    return ordered.mapInArrow(walk, COUNTED + ", parts array<long>, extended long")


def exact(name: str | Column) -> Column:
    return (F.col(name) if isinstance(name, str) else name).cast("decimal(19,0)")


def best_cut() -> Column:
    """The cut with the lowest score, of equals the first: a struct of score, k, l and r."""
    def cut(left: Column, k: Column) -> Column:
        right = F.element_at("ends", F.col("length") - k - 1)
        product = (exact("f") * exact("n")).cast("decimal(35,0)") * F.lit(1000)
        score = F.call_function("div", product, exact(left) * exact(right))
        return F.struct(score.alias("score"), k.alias("k"), left.alias("l"), right.alias("r"))

    return F.array_min(F.transform("starts", cut))


def collocations(docs: DataFrame, min_count: int = 100, absorb_percent: int = 100, most: int = 2000,
                 block_words: int = 500_000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` strongest phrases of each language.

    Texts (A-Z in lower case) are cut into pieces at ``.,;:!?`` and line breaks, and pieces into
    words at spaces and tabs. A phrase has two to five words of one piece and ``a`` occurrences,
    ``min_count`` or more. ``n`` is the language's number of words. Cut in two parts with ``l`` and ``r`` occurrences, a phrase
    scores ``1000 a n / (l r)``, rounded down; its weakest cut counts. A phrase within a
    longer one that has ``absorb_percent`` of its occurrences is left out. Equal scores are ordered by ``a``,
    then by phrase. Texts without language count as ``und``; null and empty texts hold no word; repeated rows
    count again; an empty table gives an empty result. Tasks count ``block_words`` words together before a shuffle.
    """
    counts = materialize(phrase_counts(docs, min_count, block_words))
    totals = counts.where("length = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = counts.where(F.col("f") >= min_count)
    keys = ["lang", "phrase"]
    starts = stream_counts(frequent, True).withColumnRenamed("parts", "starts").where("length > 1")
    ends = stream_counts(frequent, False).where("length > 1").select(
        *keys, F.col("parts").alias("ends"), F.col("extended").alias("extended_left"))
    phrases = (starts.hint("merge").join(ends, keys)
               .where(100 * F.greatest("extended", "extended_left") < absorb_percent * F.col("f"))
               .join(totals, "lang").withColumn("cut", best_cut()))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    return (phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", "cut.score"))


def collocations_job(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(documents(spark, root))
