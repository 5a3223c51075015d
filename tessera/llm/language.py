"""Language of a text from the rank order of its character n-grams.

A profile lists the most frequent n-grams of a language. A text is compared with
each profile by the out-of-place distance: how far the text's own most frequent
n-grams stand from their ranks in the profile, summed up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.toxicity import is_held_out
from tessera.llm.words import documents, map_batches

PROFILE_LENGTH = 300
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the 1- to 3-grams of a text's lower-case letters.

    Runs of other characters act as one word boundary, which n-grams may start
    or end with but not contain. A code holds up to three code points of 21 bits.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    points = np.concatenate([[0], np.where(_letters()[points.astype(int)], points, 0), [0]]).astype(np.uint64)
    points = points[np.concatenate([[True], (points[1:] > 0) | (points[:-1] > 0)])]
    shift = np.uint64(21)
    pairs = points[:-1] << shift | points[1:]
    triples = (pairs[:-1] << shift | points[2:])[points[1:-1] > 0]
    return np.unique(np.concatenate([points[points > 0], pairs, triples]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The n-grams a profile lists, most frequent first, ties by code."""
    return grams[np.lexsort((grams, -counts))[:PROFILE_LENGTH]]


@dataclass(frozen=True)
class Profiles:
    """Ranks of all profiled n-grams (rows, sorted by code) in every language (columns)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and how clearly it leads: 0 for a tie, 1 for a perfect match."""
        grams, counts = ngram_counts(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        own = most_frequent(grams, counts)
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        known = self.grams[at] == own
        distance = np.full((len(own), len(self.languages)), float(PROFILE_LENGTH))
        places = np.arange(len(own))[known, None]
        ranks = self.ranks[at[known]]
        distance[known] = np.where(ranks < PROFILE_LENGTH, np.abs(ranks - places), PROFILE_LENGTH)
        total = distance.sum(axis=0)
        best = int(np.argmin(total))
        others = np.delete(total, best)
        rival = others.min() if len(others) else float(PROFILE_LENGTH * len(own))
        return self.languages[best], float(1 - total[best] / rival) if rival else 0.0


def learn_profiles(docs: DataFrame) -> Profiles:
    """Profiles of all languages that ``docs`` names, from all its texts.

    Each task adds up its own counts before the shuffle; only the profiles reach
    the driver. Rows with a null text or language are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text.as_py()))
            for lang, parts in found.items():
                parts += [totals[lang]] if lang in totals else []
                grams, owner = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                counts = np.bincount(owner, np.concatenate([c for _, c in parts]), len(grams))
                totals[lang] = grams, counts.astype(np.int64)
        for lang, (grams, counts) in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)),
                                              pa.array(counts)], names=["lang", "gram", "seen"])

    usable = docs.where("text is not null and lang is not null").select("text", "lang")
    order = Window.partitionBy("lang").orderBy(F.desc("seen"), "gram")
    rows = (map_batches(usable, count, "lang string, gram long, seen long")
            .groupBy("lang", "gram").agg(F.sum("seen").alias("seen"))
            .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < PROFILE_LENGTH)
            .select("lang", "gram", "rank").collect())
    languages = sorted({r[0] for r in rows})
    grams = np.unique(np.array([r[1] for r in rows], np.int64).view(np.uint64))
    ranks = np.full((len(grams), len(languages)), PROFILE_LENGTH)
    for lang, gram, rank in rows:
        ranks[np.searchsorted(grams, np.uint64(gram)), languages.index(lang)] = rank
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``doc_id, lang_pred, score`` per document; ``und`` where the text is null or has no letter."""
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(rows, predict, "doc_id long, lang_pred string, score double")


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = documents(spark, root)
    found = identify(docs, learn_profiles(docs.where(~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
