"""Corpus operators against brute force, exact round trips and planted cases. All texts are made up."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pytest

from tessera.llm import (decontamination, document_quality, language, mixing, near_duplicates, sharding,
                         toxicity, training_order, vector_search)

DOCS = "doc_id long, text string, source string, lang string"
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ne", "su") for b in ("r", "t", "v", "n") for c in ("a", "e", "or", "ul", "i")]


def text(seed: int, count: int = 120) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows and a clashing column."""
    rows = [(1, text(1), "a", "en"), (1, text(1), "a", "en"), (2, text(1), "b", None), (3, "", "a", "en"),
            (4, None, None, None), (None, text(2), "a", "en"), (None, None, None, None), (5, text(3, 60_000), "b", "en"),
            (6, " \n ", "c", "en"), (7, "12 34", None, "en"), (2, text(4), "a", "en")]
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], DOCS + ", codes int")


def test_near_copies_form_classes(spark):
    words = text(10).split()
    near, far = words.copy(), words.copy()
    near[50] = "changed"
    far[::8] = ["changed"] * len(far[::8])
    moved = words[60:] + words[:60]
    rows = [(1, " ".join(words)), (2, " ".join(words)), (3, " ".join(near)), (4, " ".join(far)), (5, text(11)), (6, " ".join(moved[:90]))]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.class_id for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}


def test_variants_meet_through_their_base(spark):
    """Variants resemble their base by 0.81, but not one another; the classes are those of all pairs."""
    rng = random.Random(5)
    texts = []
    for base in range(4):
        words = text(50 + base, 100).split()
        texts.append(words)
        for number in range(60):
            changed = words.copy()
            for place in (rng.randrange(5, 45), rng.randrange(55, 95)):
                changed[place] = f"changed{number}x{place}"
            texts.append(changed)
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert near_duplicates.duplicate_classes(docs).select("class_id").distinct().count() == 4


def test_every_similar_pair_of_a_bucket_is_found(spark):
    """Texts share a long passage, and only some of them are copies of each other."""
    passage = text(60, 100).split()
    rows = [(i, " ".join(passage + text(100 + i // 2, 60).split() + [f"end{i}"])) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == {i: i - i % 2 for i in range(120)}


def common_words(left: list, right: list) -> int:
    """Length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(right) + 1)
    for a in left:
        above, row = row, [0]
        for place, b in enumerate(right):
            row.append(above[place] + 1 if a == b else max(row[-1], above[place + 1]))
    return row[-1]


def similarity(left: list, right: list) -> float:
    common = common_words(left, right)
    return common / max(1, len(left) + len(right) - common)


def altered(rng: random.Random, words: list, share: float) -> list:
    """The words with a share of them replaced, dropped or followed by a new one."""
    return [w for word in words for w in (
        [word] if rng.random() >= share else rng.choice([[f"new{rng.randrange(10**9)}"], [], [word, f"more{rng.randrange(10**9)}"]]))]


def test_alignment_equals_the_whole_table():
    rng = random.Random(2)
    outcomes = []
    for _ in range(400):
        left = rng.choices(range(rng.choice([3, 10, 1000])), k=rng.randint(1, 40))
        right = altered(rng, left, rng.choice([0, 0.1, 0.2, 0.5]))
        codes = [np.array([hash(w) & (1 << 63) - 1 for w in words], np.uint64) for words in (left, right)]
        expected = similarity(left, right) >= 0.8 - 1e-12
        assert near_duplicates.Alignment(codes[0]).is_similar(codes[1], 0.8) == expected
        outcomes.append(expected)
    assert 100 < sum(outcomes) < 350


def test_classes_equal_those_of_all_pairs(spark):
    """Copies with up to an eighth of their words altered: nine in ten are found, and no others are joined."""
    rng = random.Random(7)
    texts, family = [], []
    for base in range(60):
        words = text(500 + base, rng.choice([40, 100, 250])).split()
        for _ in range(4):
            texts.append(altered(rng, words, rng.choice([0.02, 0.05, 0.08, 0.12])))
            family.append(base)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if family[i] == family[j] and similarity(texts[i], texts[j]) >= 0.8]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    found = sum(classes[i] == classes[j] for i, j in pairs)
    assert len(pairs) > 150 and found >= 0.9 * len(pairs)
    assert all(family[i] == family[c] for i, c in classes.items())


def test_different_texts_without_id_or_with_one_id_stay(spark):
    rows = [(None, text(i)) for i in range(5)] + [(9, text(5)), (9, text(6)), (None, None), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.drop_near_duplicates(docs).count() == 9
    assert near_duplicates.duplicate_classes(docs).count() == 9


def test_odd_rows_survive_deduplication(odd):
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    texts = [r.text for r in kept.collect()]
    assert texts.count(text(1)) == 1 and texts.count(None) == 2 and text(2) in texts
    assert near_duplicates.drop_near_duplicates(odd.where("false")).count() == 0


def test_benchmark_passages_tolerate_substitutions(spark):
    item = text(20, 30).split()
    changed = item.copy()
    changed[7] = changed[19] = "other"
    rows = [(1, text(21) + " " + " ".join(item) + " " + text(22)), (2, text(23) + " " + " ".join(changed)), (3, text(24)), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "too short"), (None, text(24))], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_passages(docs, bench).collect()}
    assert set(found) == {1, 2}
    assert (found[1].item_id, found[1].doc_start, found[1].length, found[1].matched) == (9, 120, 30, 30)
    assert found[2].matched == 28
    # One item per block gives the same result as one block.
    assert {r.doc_id for r in decontamination.decontaminate(docs, bench, block_words=1).collect()} == {3, 4}


def test_longest_stretch_equals_brute_force():
    draw = np.random.default_rng(4)
    for _ in range(300):
        item = draw.integers(0, 3, draw.integers(1, 25)).astype(np.uint64)
        codes = draw.integers(0, 3, draw.integers(1, 40)).astype(np.uint64)
        offset = int(draw.integers(-10, 30))
        same = {i: bool(codes[i + offset] == item[i]) for i in range(len(item)) if 0 <= i + offset < len(codes)}
        spans = [j - i for i in same for j in range(i + 1, max(same) + 2) if sum(same[k] for k in range(i, j)) * 5 >= 4 * (j - i)]
        start, length, matched = decontamination.longest_stretch(codes, item, offset, 0.8)
        assert length == max(spans, default=0) and matched == sum(same[k] for k in range(start, start + length))


def test_changed_words_near_the_ends_do_not_hide_an_item(spark):
    """Every item of 13 to 20 words is found with a fifth of its words replaced, the outer ones among them."""
    items = {size: text(700 + size, size).split() for size in range(13, 21)}
    docs = []
    for size, item in items.items():
        for places in ([0], [2], [size - 1], [1, size - 2], [0, size // 2], [2, size - 3, size // 2]):
            if len(places) * 5 <= size:
                changed = [f"other{i}" if i in places else word for i, word in enumerate(item)]
                docs.append((size * 100 + len(docs), " ".join([text(size), *changed, text(size + 1)])))
    short = text(800, 7)
    docs += [(1, text(801) + " " + short + " " + text(802)), (2, text(801) + " " + short.replace(short.split()[3], "other") + " " + text(802))]
    bench = [(size, " ".join(item)) for size, item in items.items()] + [(7, short)]
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(bench, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7)] + [(i, i // 100) for i, _ in docs if i > 2]


def test_factorization_machine_learns_pairs():
    """Terms 1 and 2 are harmless alone and toxic together."""
    rng = np.random.default_rng(3)
    rows, labels = [], []
    for _ in range(3000):
        present = np.flatnonzero(rng.random(3) < 0.5)
        rows.append(np.concatenate([present, rng.integers(10, 500, 5)]))
        labels.append(int(1 in present and 2 in present))
    model = toxicity.fit(rows[:2000], np.array(labels[:2000]), buckets=512)
    scores = np.array([model.score(np.unique(r).astype(np.uint64)) for r in rows[2000:]])
    assert ((scores > 0.5) == np.array(labels[2000:])).mean() > 0.98


def test_toxicity_scores_every_row(spark, odd):
    model = toxicity.train(odd, spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int"))
    scored = toxicity.score_documents(odd, model)
    assert scored.count() == odd.count() and scored.where("score between 0 and 1").count() == odd.count()


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, text(i, 20 + i % 9), "abc"[i % 3], None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    planned = mixing.plan_mix(docs).toPandas()
    for _, part in planned.groupby("source"):
        assert abs((part.mix_size * part.mix_copies).sum() - part.mix_target.iloc[0]) <= 30
    assert mixing.mix_documents(docs).count() == planned.mix_copies.sum()
    assert mixing.source_targets({"b": 100, "a": 100, None: 100}, (5, 2, 1), 1.5, 2) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})


def test_mix_of_odd_rows(odd):
    planned = mixing.plan_mix(odd)
    assert planned.count() == odd.count()
    assert planned.where("text is null and mix_copies > 0").count() == 0
    assert mixing.plan_mix(odd.where("false")).count() == 0


def test_training_shards_round_trip(spark, odd, tmp_root):
    stored = f"{tmp_root}/docs"
    odd.write.parquet(stored)
    vocabulary = training_order.default_vocabulary()
    docs = spark.read.parquet(stored)
    places = training_order.write_training_shards(docs, f"{tmp_root}/out", vocabulary, 64, 100).toPandas()
    layout = training_order.Layout(*spark.read.parquet(f"{tmp_root}/out/layout").first())
    files = sorted(Path(f"{tmp_root}/out/shards".removeprefix("file:")).glob("part-*"))
    shards = [np.fromfile(f, layout.record) for f in files]
    assert sum(map(len, shards)) == layout.sequences and all(len(s) == 100 for s in shards[:-1])
    encoder = training_order.Encoder(Path(vocabulary).read_bytes())
    for doc_id, value in [(5, text(3, 60_000)), (7, "12 34"), (3, "")]:
        parts = places[places.doc_id == doc_id].sort_values("part_no")
        found = b"".join(shards[p.shard]["tokens"][p.record][p.start:p.start + p.tokens].tobytes() for p in parts.itertuples())
        assert found == encoder.encode(value)


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1024, 5000])
def test_permutation_is_one_to_one(total):
    assert sorted(training_order.permute(np.arange(total), total, 5)) == list(range(total))


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 8)) * rng.lognormal(0, 1, (400, 1))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1001, [1.0, None] * 4), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [1.0] * 8), (1004, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.top_products(frame, frame["vec_id"] % 20 == 0, first_look=16, block=7).collect()
    whole = np.floor(vectors * 1024).astype(int)
    for query in range(0, 400, 20):
        expected = sorted((-int(whole[query] @ whole[i]), i) for i in range(400) if i != query)[:10]
        assert sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query) == \
            [(n + 1, i, -s) for n, (s, i) in enumerate(expected)]


def test_shards_are_even_and_maps_are_edited(spark, odd, tmp_root):
    docs = spark.createDataFrame([(i, text(i, 5 + i % 40), "a", None) for i in range(3000)], DOCS)
    rows = sharding.shard_documents(docs, 4, f"{tmp_root}/map").toPandas()
    for _, part in rows.groupby("shard"):
        assert sorted(part.position) == list(range(len(part)))
    sizes = rows.text.str.len().groupby(rows["shard"]).sum()
    assert sizes.max() < 1.02 * sizes.min()
    before = sharding.load_map(spark, f"{tmp_root}/map")
    sharding.shard_documents(docs, 5, f"{tmp_root}/map").count()
    after = sharding.load_map(spark, f"{tmp_root}/map")
    moved = [s for s in before if before[s] != after[s]]
    assert all(after[s] == 4 for s in moved) and sharding.load_map(spark, f"{tmp_root}/map", 1) == before
    assert sharding.shard_documents(odd, 3, f"{tmp_root}/odd").count() == odd.count()


def test_languages_and_quality_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    held = language.language_job(spark, root).where("held_out").collect()
    assert sum(docs[r.doc_id] == r.lang_pred for r in held) > 0.95 * len(held)
    good = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in document_quality.quality_job(spark, root).where("held_out").collect() if r.doc_id in good]
    assert sum(good[r.doc_id] == r.predicted for r in held) > 0.9 * len(held)


def test_language_of_odd_rows(odd):
    found = language.identify(odd, language.learn_profiles(odd)).toPandas()
    assert len(found) == odd.count() and set(found.lang_pred) == {"en", "und"}
    assert set(language.identify(odd, language.learn_profiles(odd.where("false"))).toPandas().lang_pred) == {"und"}
