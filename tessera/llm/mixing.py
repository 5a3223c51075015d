"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is
the number of its source's words up to its end, divided by the source's target.
Sorted by that time, every stretch of the mix holds the sources in proportion
to their targets, and at time 1 each source has delivered exactly its target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import documents, free_name

WORD = r"[^\x20\x09-\x0D]+"
PARTS = 1024


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], share: float,
                   most_repeats: float) -> dict[str | None, float]:
    """Words to take per source: ``share`` of all words, split by weight.

    The sources take the weights in turn, in code point order with null last. No
    target exceeds ``most_repeats`` times its source; what is cut off goes to the
    other sources by weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_weights = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    budget = share * sum(sizes.values())
    targets: dict[str | None, float] = {}
    while open_weights:
        unit = budget / sum(open_weights.values())
        full = [s for s, weight in open_weights.items() if weight * unit > most_repeats * sizes[s]]
        if not full:
            return targets | {s: weight * unit for s, weight in open_weights.items()}
        for name in full:
            targets[name] = float(most_repeats * sizes[name])
            budget -= targets[name]
            del open_weights[name]
    return targets


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: int = 2,
             seed: int = 17) -> DataFrame:
    """The documents with ``mix_size, mix_source_size, mix_target, mix_copies, mix_finish``.

    ``mix_copies`` says how often the mix takes a document: a source whose target
    exceeds its words is read again from the start. A document at the cut is taken
    if more than half of it lies before. ``mix_finish`` is the virtual finish time
    of the first copy, null where the source has no words to take. Null and empty
    texts have no words and are never taken. The order depends on ids and texts
    alone, so reruns agree; rows equal in both are interchangeable.

    A source of any size is summed in parts, so no task sees a whole source; one
    row per source reaches the driver.
    """
    spark = docs.sparkSession
    key, part = free_name(docs, "mix_key"), free_name(docs, "mix_part")
    rows = (docs.withColumn("mix_size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
            .withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text"))
            .withColumn(part, F.struct("source", F.pmod(key, F.lit(PARTS)).alias("part"))))
    # Comparing the pair as one value also matches null sources, and lets the join and the window share a shuffle.
    sums = (rows.groupBy(part).agg(F.sum("mix_size").alias("words"))
            .select(F.col(part).alias("mix_group"), F.col(f"{part}.source").alias("mix_source"), "words"))
    sizes = {r[0]: r[1] for r in sums.groupBy("mix_source").agg(F.sum("words")).collect()}
    targets = source_targets(sizes, weights, share, most_repeats)
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                  "source_ string, mix_source_size long, mix_target double")
    earlier = Window.partitionBy("mix_source").orderBy("mix_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sums.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .join(table, F.col("mix_source").eqNullSafe(F.col("source_"))).drop("source_", "mix_source", "words"))
    within = Window.partitionBy(part).orderBy(key, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("before") + F.sum("mix_size").over(within)
    middle = F.col("mix_end") - F.col("mix_size") / 2
    copies = sum((middle + F.lit(i) * F.col("mix_source_size") <= F.col("mix_target")).cast("int")
                 for i in range(most_repeats))
    return (rows.join(starts, rows[part] == starts["mix_group"])
            .withColumn("mix_end", end)
            .withColumn("mix_copies", F.when(F.col("mix_size") > 0, copies).otherwise(0))
            .withColumn("mix_finish", F.try_divide(F.col("mix_end"), F.col("mix_target")))
            .select(*[docs[c] for c in docs.columns], "mix_size", "mix_source_size", "mix_target", "mix_copies",
                    "mix_finish"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents as often as they are taken, range-sorted by virtual finish time."""
    planned = plan_mix(docs, **options).where("mix_copies > 0")
    again = F.col("mix_source_size") / F.col("mix_target")
    return (planned.withColumn("mix_copy", F.explode(F.sequence(F.lit(0), F.col("mix_copies") - 1)))
            .withColumn("mix_finish", F.col("mix_finish") + F.col("mix_copy") * again)
            .repartitionByRange("mix_finish", "doc_id").sortWithinPartitions("mix_finish", "doc_id")
            .select(*docs.columns))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    docs = documents(spark, root).select("doc_id", "source", "text")
    return plan_mix(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"), "source",
        F.col("mix_finish").alias("finish_time"))
