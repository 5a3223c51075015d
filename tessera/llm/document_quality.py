"""Document quality from its own signs and from the site it comes from.

A naive Bayes classifier weighs measurable signs of a text, each cut into bins.
Sites and the paths below them then get a posterior share of good documents: the
mean over their documents, shrunk towards the level above. How much a site with
few documents is shrunk follows from how far sites really differ (empirical Bayes).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.toxicity import is_held_out
from tessera.llm.words import documents, free_name
from tessera.session import materialize

BINS = 20


SIGNS = ("words", "symbols", "distinct_words", "word_length", "repeated_lines", "capitals")


def signs(text: Column) -> Column:
    """A struct with one bin from 0 to ``BINS`` for each of ``SIGNS``; a null text has no words."""
    share = lambda part, whole: F.least(F.floor(BINS * part / whole), F.lit(BINS)).cast("int")

    def measure(parts: Column) -> Column:
        text, tokens, lines = parts["text"], parts["tokens"], parts["lines"]
        count = F.greatest(F.size(tokens), F.lit(1))
        return F.struct(
            F.least(F.floor(2 * F.log2(count)), F.lit(BINS)).cast("int").alias("words"),
            share(F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:!?'\"-]+")), count).alias("symbols"),
            share(F.size(F.array_distinct(tokens)), count).alias("distinct_words"),
            F.least(F.floor(F.length(text) / count), F.lit(BINS)).cast("int").alias("word_length"),
            share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)).alias("repeated_lines"),
            share(F.regexp_count(text, F.lit(r"\p{Lu}+")), count).alias("capitals"))

    text = F.coalesce(text, F.lit(""))
    # One array element carries the pieces, so that each is split a single time.
    parts = F.struct(text.alias("text"), F.split(F.trim(text), r"\s+").alias("tokens"), F.split(text, "\n").alias("lines"))
    return F.transform(F.array(parts), measure)[0]


def learn_signs(rows: DataFrame) -> tuple[float, dict[str, list[float]]]:
    """The log odds of a good document, and what each sign's bin adds to them.

    ``rows`` holds ``signs`` and a 0/1 ``quality``. The counts of all bins come from
    one aggregate of fixed size.
    """
    good = F.col("quality") == 1
    counts = [F.count_if((F.col(f"signs.{name}") == b) & (good if label else ~good)) for name in SIGNS for label in (0, 1)
              for b in range(BINS + 1)]
    total, positive, *found = rows.agg(F.count("*"), F.count_if(good), *counts).first()
    prior = math.log((positive + 1) / (total - positive + 1))
    evidence = {}
    for number, name in enumerate(SIGNS):
        bad, fine = (found[(2 * number + label) * (BINS + 1):][:BINS + 1] for label in (0, 1))
        evidence[name] = [math.log((f + 0.5) / (positive + 0.5 * BINS)) - math.log((b + 0.5) / (total - positive + 0.5 * BINS))
                          for b, f in zip(bad, fine)]
    return prior, evidence


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def shrink(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """Add column ``name``: each group's mean, shrunk towards its ``parent`` share.

    ``groups`` holds ``docs``, ``good`` (sum of probabilities) and ``squares`` (of
    them). The weight of the parent, in documents, is the spread within groups over
    the spread between them, both estimated from all groups.
    """
    mean = F.col("good") / F.col("docs")
    within = F.sum(F.col("squares") - F.col("good") * mean) / F.greatest(F.sum(F.col("docs") - 1), F.lit(1))
    spread = F.sum(F.col("docs") * (mean - F.col(parent)) ** 2)
    inside, gap, count, docs = groups.agg(within, spread, F.count("*"), F.sum("docs")).first()
    between = max(0.0, (gap or 0.0) - (count or 0) * max(inside or 0.0, 0.0)) / max(docs or 1, 1)
    weight = min(1e6, max(1.0, (inside or 0.0) / between)) if between > 0 else 1e6
    return groups.withColumn(name, (F.col("good") + weight * F.col(parent)) / (F.col("docs") + weight))


def measure_documents(docs: DataFrame) -> DataFrame:
    """The documents with their ``signs``, without their text."""
    return docs.withColumn("signs", signs(F.col("text"))).drop("text")


def score_quality(docs: DataFrame, labels: DataFrame, site: str, path: str, name: str = "quality_score") -> DataFrame:
    """Measured documents with a quality score from 0 to 1 in column ``name``.

    ``docs`` comes from ``measure_documents``, best stored, as it is read several
    times. ``labels`` holds ``doc_id`` and a 0/1 ``quality``; rows with a null in
    either are left out, and of several labels for one document the lowest counts.
    ``site`` and ``path`` are columns of ``docs``; nulls form a site or path of
    their own. Null and empty texts are scored by their signs like any other.

    Sums per path are combined before the shuffle, sites are summed from paths, and
    the learned odds are a fixed number of values.
    """
    probability, evidence = free_name(docs, "own_quality"), free_name(docs, "quality_evidence")
    place = free_name(docs, "quality_place")
    known = (labels.where("doc_id is not null and quality is not null")
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    prior, odds = learn_signs(docs.select("doc_id", "signs").join(known, "doc_id"))
    added = sum(F.element_at(F.array(*map(F.lit, odds[n])), F.col(f"signs.{n}") + 1) for n in SIGNS)
    rows = (docs.withColumn(evidence, added).withColumn(probability, 1 / (1 + F.exp(-(F.col(evidence) + prior))))
            .withColumn(place, F.struct(F.col(site).alias("site"), F.col(path).alias("path"))))
    p = F.col(probability)
    paths = rows.groupBy(place).agg(F.count("*").alias("docs"), F.sum(p).alias("good"), F.sum(p * p).alias("squares"))
    paths = paths.select(F.struct(f"{place}.site").alias("site"), F.col(place).alias("place"), "docs", "good", "squares")
    sites = paths.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "squares")])
    share = sites.agg(F.sum("good") / F.sum("docs")).first()[0] or 0.5
    sites = shrink(sites.withColumn("all_docs", F.lit(share)), "all_docs", "site_share").select("site", "site_share")
    paths = shrink(paths.join(sites, "site"), "site_share", "path_share").select("place", "path_share")
    share_of_path = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), F.col("path_share")))
    final = F.col(evidence) + prior + _odds(share_of_path) - math.log(share / max(1e-9, 1 - share))
    return rows.join(paths, rows[place] == paths["place"]).select(*[docs[c] for c in docs.columns],
                                                                  (1 / (1 + F.exp(-final))).alias(name))


def quality_job(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Quality score and verdict of every document; its language is the path below its source."""
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~is_held_out())
    docs = materialize(measure_documents(documents(spark, root).select("doc_id", "text", "source", "lang")))
    scored = score_quality(docs, labels, "source", "lang")
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= threshold).cast("int").alias("predicted"))
