"""Group spelling variants: rare words one edit away from a far more frequent one.

Pivotal grams find the pairs. The bigrams of a word are ranked from rare to frequent; the
first three are its gram prefix, and two of them that do not overlap are its pivots. One
edit cannot touch both pivots, so of two words one edit apart, one has a pivot that stands in the
other's gram prefix. The edit lies on one side of that bigram, and in one half of that side. All
else is the same in both words and makes the join key, which also fixes the bigram's position:
few words share a key, however many words hold the bigram.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from math import ceil, inf, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import map_batches
from tessera.session import materialize

# Letters A-Z, a-z and U+00C0 to U+00FF, as UTF-8 bytes.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")
EDITS = 1
GRAM = 2


def word_counts(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word, n``: runs of letters with A-Z in lower case, and how often they stand in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch["text"].to_pylist():
                found.update(LETTERS.findall(text.lower()))
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()).cast(pa.string()),
                                              pa.array(found.values(), pa.int64())], names=["word", "n"])

    texts = docs.where("text is not null").select(F.col("text").cast("binary").alias("text"))
    return (map_batches(texts, count, "word string, n long").where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def grams(word: str) -> list[str]:
    return [word[i:i + GRAM] for i in range(len(word) - GRAM + 1)]


def gram_prefix(word: str, counts: dict[str, int]) -> list[int]:
    """Positions of a word's rarest bigrams; further places of the last one belong to them."""
    found = grams(word)
    ranked = sorted(range(len(found)), key=lambda i: (counts[found[i]], found[i]))
    last = found[ranked[GRAM * EDITS]]
    return sorted(ranked[:GRAM * EDITS + 1] + [i for i in ranked[GRAM * EDITS + 1:] if found[i] == last])


def pivots(word: str, prefix: list[int], counts: dict[str, int]) -> tuple[int, ...]:
    """Positions of the ``EDITS + 1`` bigrams of a gram prefix that don't overlap and are the rarest together.

    ``best[i][k]`` is the rarest choice of k bigrams among the first i positions.
    """
    best = [[(0.0, ())] + [(inf, ())] * (EDITS + 1)]
    for number, at in enumerate(prefix):
        before = best[bisect_right(prefix, at - GRAM)]
        taken = [(weight + counts[word[at:at + GRAM]], (*chosen, at)) for weight, chosen in before[:-1]]
        best.append([best[number][0], *map(min, best[number][1:], taken)])
    return best[-1][-1][1]


def side_keys(word: str, end: int, length: int) -> list[str]:
    """What ``word`` shares with a word of ``length`` letters if the one edit lies after ``end``.

    That is all up to ``end``, and the first or the second half of the other word's rest.
    """
    middle = (end + length) // 2
    rest = len(word) - length + middle
    return [f"{length} {word[:middle]}"] + ([f"{length} {word[:end]} {word[rest:]}"] if rest >= end else [])


def prefix_keys(word: str, prefix: list[int]) -> set[tuple[str, bool]]:
    """The keys under which a word is found by any bigram of its gram prefix, read forwards and backwards."""
    size, back = len(word), word[::-1]
    return ({(key, False) for at in prefix for key in side_keys(word, at + GRAM, size)}
            | {(key, True) for at in prefix for key in side_keys(back, size - at, size)})


def pivot_keys(word: str, chosen: tuple[int, ...]) -> set[tuple[str, bool]]:
    """The keys that find the words one edit away by the first pivot, or else by the last."""
    size, back = len(word), word[::-1]
    lengths = range(size - EDITS, size + EDITS + 1)
    return ({(key, False) for length in lengths for key in side_keys(word, chosen[0] + GRAM, length)}
            | {(key, True) for length in lengths for key in side_keys(back, size - chosen[-1], length)})


def gram_keys(words: DataFrame) -> DataFrame:
    """``word, n, is_pivot, key, backwards``: the keys of every word's pivots and of its gram prefix.

    The bigram counts that rank them fit in memory: the letters allow about 10,000 bigrams.
    """
    split = F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, GRAM))
    counts = dict(words.select(F.explode(split).alias("gram")).groupBy("gram").count().collect())

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist()):
                prefix = gram_prefix(word, counts)
                rows += [(word, n, False, *key) for key in prefix_keys(word, prefix)]
                rows += [(word, n, True, *key) for key in pivot_keys(word, pivots(word, prefix, counts))]
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.string(), pa.int64(), pa.bool_(), pa.string(), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             names=["word", "n", "is_pivot", "key", "backwards"])

    return words.mapInArrow(keys, "word string, n long, is_pivot boolean, key string, backwards boolean")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every ordered pair of words one edit apart."""
    keys = materialize(gram_keys(words))
    held = keys.where("not is_pivot").select("key", "backwards", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = (keys.where("is_pivot").join(held, ["key", "backwards"]).where("word != near")
             .where(F.levenshtein("word", "near", EDITS) == EDITS))
    back = [F.col(was).alias(name) for was, name in (("near", "word"), ("near_n", "n"), ("word", "near"), ("n", "near_n"))]
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(*back)))).distinct()


def with_roots(words: DataFrame, ratio: int) -> DataFrame:
    """Add ``root``: the end of a word's chain of forms.

    Each form is ``ratio`` times as frequent as the word before, which bounds the chain. Every step
    replaces the root by its own root and so doubles the part of the chain that is covered.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    chain = max(2, ceil(log(most, ratio)) + 1)
    roots = words.select("word", F.coalesce("form", "word").alias("root"))
    for _ in range(ceil(log(chain, 2))):
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(following, "root").select("word", F.col("next").alias("root")))
    return words.join(roots, "word")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of the texts.

    Words have ``min_length`` letters and ``min_count`` occurrences or more. ``n_near``
    counts the words one inserted, deleted or replaced letter away. The most frequent of them
    (of equals the first in code-point order) is the word's ``form`` if it is at least ``ratio`` times
    as frequent; else ``form`` is null. ``root`` follows forms to the last. Null and empty texts
    hold no word; repeated rows count again; an empty table gives an empty result.
    ``min_length`` must be 4 or more, so that a word has three bigrams, and ``ratio`` 2 or more.
    """
    words = materialize(word_counts(docs, min_length, min_count))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"),
                                                 F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    best_n = -F.col("best.order")
    is_variant = best_n >= ratio * F.col("n")
    formed = materialize(words.join(near, "word", "left").select(
        "word", F.when(is_variant, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_variant, best_n).alias("form_n")))
    return with_roots(formed, ratio).select("word", "form", "root", "n", "n_near", "form_n")

