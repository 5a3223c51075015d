"""Near-duplicate documents by order MinHash, verified by banded alignment of their words.

The k-mers of a document are its pairs of adjacent words, each labelled with its
occurrence number, so a repeated pair counts as often as it stands. Order MinHash
takes, for each of several hash functions, the five smallest k-mers and keeps
them in text order: two documents agree only if they share the k-mers and their
order, which follows edit similarity rather than a mere overlap of words. Five small k-mers tell
copies from texts that only have a passage in common: where two texts share three quarters of their
k-mers a sketch agrees in one of four cases, where they share a third in one of 240.

Documents that agree in a sketch are candidates. Each is first compared with the
most central document of its bucket, to which most copies are linked at once. Then all
documents of a bucket that are not linked yet, directly or through others, are compared block
by block: a task holds one block and streams the other documents past it, so that a text is sent
once per block and not once per pair. Pairs whose lengths or signature bits lie too far apart are
ruled out without reading their texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import code_arrays, documents, free_name, map_batches, mix, run_hashes, small_broadcast, word_codes
from tessera.session import materialize

LENGTH = 2
MINIMA = 5
SKETCHES = 32
MEMBERS_PER_TASK_GROUP = 500
# Of this many bits two texts differ in half the share of words that they do not have in common.
SIGNATURE_BITS = 512
FACTORS = mix(np.arange(1, SIGNATURE_BITS + 1, dtype=np.uint64)) | np.uint64(1)
# A task holds texts of about this many words (8 MB of codes) and compares others with them.
BLOCK_WORDS = 1_000_000
MEMBERS_PER_BLOCK = 1000


def kmers(codes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words with their occurrence numbers, in text order.

    A shorter text has one run: all its words.
    """
    if not len(codes):
        return np.empty(0, np.uint64)
    hashes = run_hashes(codes, tuple(range(min(length, len(codes)))))
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    is_first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if is_first.all():
        return hashes
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(is_first, place, 0))
    return np.where(occurrence > 0, mix(hashes + occurrence), hashes)


def sketches(found: np.ndarray) -> np.ndarray:
    """Order-MinHash values of ``kmers``: per hash function the smallest k-mers, combined in text order."""
    taken = min(MINIMA, len(found))
    values = []
    step = max(1, (1 << 20) // len(found))
    for start in range(0, SKETCHES, step):
        ranked = found * FACTORS[start:min(start + step, SKETCHES), None]
        least = np.sort(np.argpartition(ranked, taken - 1, axis=1)[:, :taken], axis=1)
        # A factor for each place makes the sum depend on the order.
        values.append((found[least] * FACTORS[:taken]).sum(axis=1))
    return mix(np.concatenate(values) + np.arange(SKETCHES, dtype=np.uint64)).view(np.int64)


def signature(found: np.ndarray) -> np.ndarray:
    """One bit of the smallest of ``found`` under each of ``SIGNATURE_BITS`` hash functions, as longs."""
    step = max(1, (1 << 18) // len(found))
    least = np.concatenate([(found * FACTORS[i:i + step, None]).min(axis=1) for i in range(0, SIGNATURE_BITS, step)])
    return np.packbits((least >> np.uint64(20)).astype(np.uint8) & 1).view(np.int64)


class Alignment:
    """Compares texts, given as word codes, with one text.

    The similarity of two texts is the number of words that an alignment pairs, divided by the number of all
    words, pairs counted once: a copy with one word in ten replaced reaches 0.82.
    """

    def __init__(self, codes: np.ndarray):
        self.size = len(codes)
        self.words = kmers(codes, 1)
        self.places: dict[int, int] = defaultdict(int)
        for place, word in enumerate(codes.tolist()):
            self.places[word] |= 1 << place

    def is_similar(self, codes: np.ndarray, least: float) -> bool:
        """Whether the similarity is ``least`` or more.

        The longest common subsequence is found in a band: texts as similar as that can't be shifted against each other
        by more words than they may leave unpaired. One whole number holds a row of the alignment
        matrix, a bit per word; a zero bit marks a step in the number of paired words.
        """
        total = self.size + len(codes)
        needed = least * total / (1 + least) - 1e-9
        if min(self.size, len(codes)) < needed or len(np.intersect1d(self.words, kmers(codes, 1), assume_unique=True)) < needed:
            return False
        reach = int(total - 2 * needed) + 1
        band, whole = (1 << 2 * reach + 1) - 1, (1 << self.size) - 1
        row = whole
        for place, word in enumerate(codes.tolist()):
            if word in self.places:
                near = band << place - reach if place > reach else band >> reach - place
                met = row & self.places[word] & near
                row = (row + met | row - met) & whole
        return self.size - row.bit_count() >= needed


def _sketch_rows(docs: DataFrame) -> DataFrame:
    """``text_key, size, signature, sketches`` of every text with a word; ``size`` counts words."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, codes in zip(batch["text_key"].to_pylist(), code_arrays(batch["codes"])):
                if len(codes):
                    rows.append((key, len(codes), signature(kmers(codes, 1)), sketches(kmers(codes, LENGTH))))
            columns = zip(*rows) if rows else [[]] * 4
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                             names=["text_key", "size", "signature", "sketches"])

    rows = docs.where("text is not null").select(F.xxhash64("text").alias("text_key"),
                                                 word_codes(F.col("text")).alias("codes"))
    return map_batches(rows, sketch, "text_key long, size long, signature array<long>, sketches array<long>")


def bucket_members(sketched: DataFrame) -> DataFrame:
    """``bucket, member``: the texts of every sketch that several texts have.

    ``member`` holds the text key, size and signature. The smallest member is the most central text of
    a bucket: the one whose sketches are the most frequent.
    """
    keys = sketched.select("text_key", F.explode("sketches").alias("bucket"))
    shared = materialize(keys.join(keys.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1"), "bucket"))
    weights = shared.groupBy("text_key").agg((-F.sum("texts")).alias("weight"))
    bits = [F.get("signature", i).alias(f"bits_{i}") for i in range(SIGNATURE_BITS // 64)]
    members = sketched.join(weights, "text_key").select("text_key", F.struct("weight", "text_key", "size", *bits).alias("member"))
    return shared.select("bucket", "text_key").join(members, "text_key").select("bucket", "member")


def farthest_bits(similarity: float) -> float:
    """In how many signature bits texts of ``similarity`` differ at most.

    Paired words are shared words. The limit lies four standard deviations above what
    pairs that share no more than these differ in.
    """
    apart = SIGNATURE_BITS * (1 - similarity) / 2
    return apart + 4 * apart ** 0.5


def may_reach(similarity: float) -> Column:
    """Whether ``leader`` and ``member`` can be similar, by their sizes and signatures."""
    bits = [F.bit_count(F.col(f"leader.bits_{i}").bitwiseXOR(F.col(f"member.bits_{i}"))) for i in range(SIGNATURE_BITS // 64)]
    sizes = F.col("leader.size"), F.col("member.size")
    return ((F.least(*sizes) >= similarity * F.greatest(*sizes) - 1e-9)
            & (sum(bits[1:], bits[0]) <= farthest_bits(similarity)))


def open_blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``bucket, block, part, held, minor, component, text_key``: what is left to compare, by task group.

    Only buckets with texts of several components are left. Texts outside a bucket's largest component (``minor``)
    are held in blocks, and all its texts are streamed past each block, in parts. So two texts of different
    components always meet, while the members of one large group are not compared with each other.
    """
    known = materialize(members.join(groups, F.col("member.text_key") == F.col("node"), "left").select(
        "bucket", F.col("member.text_key").alias("text_key"), F.col("member.size").alias("size"),
        F.coalesce("component", "member.text_key").alias("component")))
    largest = F.max(F.struct("texts", "words", "component"))
    plan = (known.groupBy("bucket", "component").agg(F.count("*").alias("texts"), F.sum("size").alias("words"))
            .groupBy("bucket").agg(F.sum("texts").alias("texts"), F.sum("words").alias("words"), largest.alias("largest"))
            .where("texts > largest.texts")
            .select("bucket", F.col("largest.component").alias("major"),
                    F.ceil((F.col("words") - F.col("largest.words")) / BLOCK_WORDS).cast("int").alias("blocks"),
                    F.ceil(F.col("texts") / MEMBERS_PER_BLOCK).cast("int").alias("parts")))
    rows = known.join(plan, "bucket").withColumn("minor", F.col("component") != F.col("major"))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    one = lambda count, salt: F.pmod(F.xxhash64("text_key", F.lit(salt)), count).cast("int")
    columns = ["minor", "component", "text_key"]
    streamed = rows.select("bucket", each("blocks").alias("block"), one("parts", 1).alias("part"), F.lit(False).alias("held"), *columns)
    held = rows.where("minor").select("bucket", one("blocks", 2).alias("block"), each("parts").alias("part"),
                                      F.lit(True).alias("held"), *columns)
    return streamed.unionByName(held)


def member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``text_key, text`` of every text in a bucket, once per text."""
    rows = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    wanted = materialize(members.select(F.col("member.text_key").alias("text_key")).distinct())
    found = rows.join(small_broadcast(wanted), "text_key", "left_semi")
    # Exact copies are left out before any text is shuffled: the one with the smallest id stands for all.
    first = materialize(found.groupBy("text_key").agg(F.min("doc_id").alias("first_id")))
    return (found.join(small_broadcast(first), "text_key").where("doc_id <=> first_id").select("text_key", "text")
            .dropDuplicates(["text_key"]))


def duplicate_links(docs: DataFrame, sketched: DataFrame, similarity: float) -> DataFrame:
    """``node, component``: the groups of texts linked by pairs of ``similarity`` or more."""
    members = materialize(bucket_members(sketched))
    texts = materialize(member_texts(docs, members))
    led = materialize(members.join(members.groupBy("bucket").agg(F.min("member").alias("leader")), "bucket")
                      .where("leader.text_key != member.text_key"))
    pairs = materialize(led.where(may_reach(similarity))
                        .select(F.col("leader.text_key").alias("leader"), F.col("member.text_key").alias("member")).distinct())
    links = materialize(similar_pairs(texts, pairs, similarity))
    groups = connected_components(links, "leader", "member")
    further = materialize(similar_in_blocks(texts.join(sketched, "text_key"), open_blocks(led, groups), similarity))
    return groups if further.isEmpty() else connected_components(links.unionByName(further), "leader", "member")


class Block:
    """Texts that others are compared with, and which of their components are linked by now."""

    def __init__(self, bucket: int, similarity: float):
        self.bucket, self.similarity = np.int64(bucket), similarity
        self.rows: list[tuple] = []
        self.columns: list[np.ndarray] = []
        self.joined: dict[int, int] = {}

    def root(self, component: int) -> int:
        while component in self.joined:
            component = self.joined[component]
        return component

    def candidates(self, key: int, minor: bool, size: int, signature: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Numbers of the held texts that may be similar and are not compared elsewhere."""
        if not self.columns:
            self.columns = [np.array(c) for c in list(zip(*self.rows))[:4]]
        keys, sizes, signatures, sketched = self.columns
        near = np.minimum(sizes, size) >= self.similarity * np.maximum(sizes, size) - 1e-9
        if minor:
            near &= keys < key
        found = np.flatnonzero(near)
        apart = np.bitwise_count(signatures[found] ^ signature).sum(axis=1)
        found = found[apart <= farthest_bits(self.similarity)]
        # A pair that shares several sketches is compared in the bucket of the first of them only.
        return found[sketches[(sketched[found] == sketches).argmax(axis=1)] == self.bucket]

    def similar_to(self, key: int, minor: bool, component: int, codes: np.ndarray, *features) -> Iterator[int]:
        """Keys of held texts of other components that are similar; each joins the components."""
        compared = None
        for number in self.candidates(key, minor, *features).tolist():
            held_key, *_, held_component, held_codes = self.rows[number]
            ends = self.root(component), self.root(held_component)
            if ends[0] != ends[1]:
                compared = compared or Alignment(codes)
                if compared.is_similar(held_codes, self.similarity):
                    self.joined[ends[0]] = ends[1]
                    yield held_key


def similar_in_blocks(texts: DataFrame, blocks: DataFrame, similarity: float) -> DataFrame:
    """``leader, member``: similar pairs that link the components of ``open_blocks``."""
    group = ["bucket", "block", "part"]
    # The comparisons take long for their bytes: a fixed number of parts keeps every core busy.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (blocks.join(texts, "text_key").repartition(parts, *group).sortWithinPartitions(*group, F.col("held").desc())
            .select(*group, "held", "minor", "component", "text_key", "size", "signature", "sketches",
                    word_codes(F.col("text")).alias("codes")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, None
        for batch in batches:
            links = []
            plain = [batch[name].to_pylist() for name in (*group, "held", "minor", "component", "text_key", "size")]
            arrays = [code_arrays(batch[name]) for name in ("signature", "sketches", "codes")]
            for bucket, number, part, held, minor, component, key, size, bits, sketched, codes in zip(*plain, *arrays):
                if (bucket, number, part) != current:
                    current, block = (bucket, number, part), Block(bucket, similarity)
                sketched = sketched.view(np.int64)
                if held:
                    # Copies, as the arrays are views of a batch that would stay in memory with them.
                    block.rows.append((key, size, bits.copy(), sketched.copy(), component, codes.copy()))
                elif block.rows:
                    links += [(other, key) for other in block.similar_to(key, minor, component, codes, size, bits, sketched)]
            columns = zip(*links) if links else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["leader", "member"])

    return map_batches(rows, compare, "leader long, member long")


def similar_pairs(texts: DataFrame, pairs: DataFrame, similarity: float) -> DataFrame:
    """The candidate pairs whose alignment reaches ``similarity``.

    A leader with many members is sent to several groups with a part of its
    members each, and the members of a group stream past it one at a time.
    """
    parts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK_GROUP).cast("int").alias("parts"))
    members = pairs.join(parts, "leader").select(
        "leader", F.col("member").alias("text_key"), F.pmod(F.xxhash64("member"), "parts").cast("int").alias("part"))
    heads = parts.select("leader", F.col("leader").alias("text_key"),
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    rows = (members.unionByName(heads).join(texts, "text_key").repartition("leader", "part")
            .sortWithinPartitions("leader", "part", F.col("leader") != F.col("text_key"))
            .select("leader", "text_key", word_codes(F.col("text")).alias("codes")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, compared = None, None
        for batch in batches:
            links = []
            for leader, key, codes in zip(batch["leader"].to_pylist(), batch["text_key"].to_pylist(),
                                          code_arrays(batch["codes"])):
                if key == leader:
                    head, compared = leader, Alignment(codes)
                elif head == leader and compared.is_similar(codes, similarity):
                    links.append((leader, key))
            columns = zip(*links) if links else [[], []]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["leader", "member"])

    return map_batches(rows, verify, "leader long, member long")


def duplicate_classes(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, text_key, component, class_id``: one row per distinct document id and text.

    A component holds all texts linked by pairs of ``similarity`` or more. ``class_id`` is the smallest
    ``doc_id`` among its documents, null if none has an id; a document without copies is its own class. Texts without a
    word are copies only of equal texts, and a null text (``text_key`` is null) of nothing. Two texts with the same
    64-bit hash count as equal, about one pair in ten billion documents. An empty table gives an empty result.
    """
    keyed = materialize(docs.select("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_key")).distinct())
    sketched = materialize(_sketch_rows(docs).dropDuplicates(["text_key"]))
    groups = duplicate_links(docs, sketched, similarity).withColumnRenamed("node", "text_key")
    grouped = (keyed.where("text_key is not null").join(groups, "text_key", "left")
               .select("doc_id", "text_key", F.coalesce("component", "text_key").alias("component")))
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    alone = keyed.where("text_key is null").select("doc_id", "text_key", F.lit(None).cast("long").alias("component"),
                                                   F.col("doc_id").alias("class_id"))
    return grouped.join(least, "component").select("doc_id", "text_key", "component", "class_id").unionByName(alone)


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each component, with all its columns; null texts are kept as they are.

    The document with the smallest id stays, one without id only if none has one. Rows that repeat both id and
    text are one document and leave one row.
    """
    key = free_name(docs, "row_key")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    kept = (duplicate_classes(docs, similarity).where("component is not null").groupBy("component").agg(F.min(order).alias("first"))
            .select(F.xxhash64("first.doc_id", "first.text_key").alias(key)))
    rows = docs.where("text is not null").withColumn(key, F.xxhash64("doc_id", F.xxhash64("text")))
    return (rows.join(small_broadcast(materialize(kept)), key, "left_semi").dropDuplicates([key]).drop(key)
            .unionByName(docs.where("text is null")))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate class of every document, and whether it is the one to keep."""
    classes = duplicate_classes(documents(spark, root))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))
