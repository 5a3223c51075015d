"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up the weight of each term. A factorization machine also
learns a weight for every pair of terms, as the product of two short vectors,
and so can tell an insult aimed at a group from either word alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import code_arrays, documents, free_name, map_batches, word_codes


@dataclass(frozen=True)
class ToxicityModel:
    """``feature_of`` maps a term's hash bucket to its feature, or -1 where it has none."""

    feature_of: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, codes: np.ndarray) -> np.ndarray:
        found = self.feature_of[codes % np.uint64(len(self.feature_of))]
        return np.unique(found[found >= 0])

    def score(self, codes: np.ndarray) -> float:
        present = self.features(codes)
        vectors = self.factors[present]
        pairs = 0.5 * ((vectors.sum(axis=0) ** 2) - (vectors ** 2).sum(axis=0)).sum()
        return float(_sigmoid(self.bias + self.weights[present].sum() + pairs))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30.0, 30.0)))


def _informative(rows: list[np.ndarray], labels: np.ndarray, buckets: int, least_chi2: float, least_docs: int) -> np.ndarray:
    """Number the buckets whose presence depends on the label (chi-square test); others get -1."""
    seen = np.zeros(buckets)
    toxic = np.zeros(buckets)
    for present, label in zip(rows, labels):
        seen[present] += 1
        toxic[present] += label
    share = labels.mean()
    with np.errstate(divide="ignore", invalid="ignore"):
        chi2 = (toxic - seen * share) ** 2 / (seen * share * (1 - share) * (1 - seen / len(rows)))
    kept = np.flatnonzero((seen >= least_docs) & (np.nan_to_num(chi2, posinf=0.0) >= least_chi2))
    feature_of = np.full(buckets, -1, np.int32)
    feature_of[kept] = np.arange(len(kept))
    return feature_of


def fit(rows: list[np.ndarray], labels: np.ndarray, buckets: int = 1 << 20, factors: int = 4, epochs: int = 30,
        rate: float = 0.1, decay: float = 1e-4, least_chi2: float = 15.0, least_docs: int = 3) -> ToxicityModel:
    """Train on distinct term buckets per text and 0/1 labels, with AdaGrad over small batches.

    Without texts of both labels there is nothing to learn: every score is then
    the share of toxic texts (0 without any).
    """
    labels = np.asarray(labels, float)
    if not 0 < labels.sum() < len(labels):
        share = labels.mean() if len(labels) else 0.0
        bias = float(np.log((share + 1e-6) / (1 - share + 1e-6)))
        return ToxicityModel(np.full(buckets, -1, np.int32), bias, np.zeros(1), np.zeros((1, factors)))
    feature_of = _informative(rows, labels, buckets, least_chi2, least_docs)
    texts = [feature_of[r] for r in rows]
    texts = [np.sort(t[t >= 0]) for t in texts]
    count = int(feature_of.max()) + 1
    random = np.random.default_rng(7)
    # One row per feature: its linear weight, then its factor vector. The last row stands for the bias.
    table = np.concatenate([np.zeros((count + 1, 1)), random.normal(0, 0.05, (count + 1, factors))], axis=1)
    table[count, 0] = np.log(labels.mean() / (1 - labels.mean()))
    squares = np.full_like(table, 1e-6)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 64)):
            sizes = np.array([len(texts[i]) for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            terms = np.concatenate([texts[i] for i in batch]).astype(int)
            vectors = table[terms, 1:]
            sums = np.zeros((len(batch), factors))
            np.add.at(sums, owner, vectors)
            own = np.zeros(len(batch))
            np.add.at(own, owner, table[terms, 0] - 0.5 * (vectors ** 2).sum(axis=1))
            error = _sigmoid(table[count, 0] + own + 0.5 * (sums ** 2).sum(axis=1)) - labels[batch]
            step = np.zeros_like(table)
            np.add.at(step[:, 0], terms, error[owner])
            np.add.at(step[:, 1:], terms, error[owner, None] * (sums[owner] - vectors))
            step[count, 0] = error.sum()
            step = step / len(batch) + decay * table * (step != 0)
            squares += step ** 2
            table -= rate * step / np.sqrt(squares)
    return ToxicityModel(feature_of, float(table[count, 0]), table[:count, 0], table[:count, 1:])


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = 20_000, buckets: int = 1 << 20, **options) -> ToxicityModel:
    """Fit on at most ``sample_docs`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``toxic``; rows with a null in either are left
    out, and of several labels for one document the highest counts. Only the
    distinct term buckets of the sample reach the driver.
    """
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    terms = F.array_distinct(F.transform(word_codes(F.col("text")), lambda c: F.pmod(c, F.lit(buckets)).cast("int")))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(sample), "doc_id").select("toxic", terms.alias("terms")).toArrow())
    terms = rows["terms"].combine_chunks()
    values, offsets = terms.values.to_numpy(), terms.offsets.to_numpy()
    return fit([values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], rows["toxic"].to_numpy(), buckets, **options)


def score_documents(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """The documents with a toxicity score from 0 to 1 in column ``name``.

    The whole text is scored; repeats of a term count once. A null or empty text,
    and one without any known term, gets the score of the model's bias alone.
    """
    codes = free_name(docs, "codes")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(c) for c in code_arrays(batch[codes])], pa.float64())
            yield batch.drop_columns([codes]).append_column(name, scores)

    schema = docs.withColumn(name, F.lit(0.0)).schema
    return map_batches(docs.withColumn(codes, word_codes(F.col("text"))), score, schema)


def is_held_out(doc_id: str = "doc_id"):
    """Whether a document is kept out of training: one in four, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train_on_labels(spark: SparkSession, root: str, docs: DataFrame) -> ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    return train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out()))


def toxicity_job(spark: SparkSession, root: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = documents(spark, root)
    scored = score_documents(docs.select("doc_id", "text"), train_on_labels(spark, root, docs))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
