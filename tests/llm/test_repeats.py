"""Exact copies, spelling variants and collocations against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import collocations, exact_duplicates, spelling

DOCS = "doc_id long, text string, lang string, place int"


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, repeated rows and ids, a very long text, and a column whose name clashes."""
    rows = [(1, "one  text", "en"), (2, "one text", "en"), (2, "one text", "en"), (None, "one\ttext", None), (3, None, "en"),
            (4, "", "de"), (5, " ", "de"), (6, "word " * 50_000, "en"), (None, "no id", "en"), (None, "no id", "en"), (7, "One text", "en")]
    return spark.createDataFrame([(*row, i) for i, row in enumerate(rows)], DOCS)


def test_exact_copies(spark, odd):
    rows = exact_duplicates.exact_copies(odd, counters=4).collect()
    assert len(rows) == odd.count()
    groups = defaultdict(list)
    for row in odd.collect():
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "").encode()).hexdigest()].append(row.doc_id)
    found = defaultdict(list)
    for row in rows:
        found[row.text_sha256].append(row)
    assert set(found) == set(groups)
    for digest, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        assert sorted(str(r.doc_id) for r in found[digest]) == sorted(map(str, ids))
        assert {(r.keep_id, r.group_size) for r in found[digest]} == {(keep, len(ids))}
        assert [r.doc_id for r in found[digest] if r.kept] == [keep]


@pytest.mark.parametrize("counters", [1, 3, 1000])
def test_one_copy_stays(odd, counters):
    kept = exact_duplicates.drop_exact_copies(odd, counters)
    assert kept.columns == odd.columns
    assert sorted((str(r.doc_id), (r.text or "")[:8]) for r in kept.collect()) == [
        ("1", "one  tex"), ("3", ""), ("5", " "), ("6", "word wor"), ("7", "One text"), ("None", "no id")]


def test_misra_gries_keeps_frequent_keys():
    """Any key with over 1/(counters + 1) of the rows survives, however the rows are cut into batches."""
    draw = np.random.default_rng(5)
    rows = draw.permutation(np.concatenate([np.full(900, 1), np.full(700, 2), np.arange(10, 3000)]))
    keys = counts = np.empty(0, np.int64)
    for part in np.array_split(rows, 17):
        keys, counts = exact_duplicates.misra_gries(np.concatenate([keys, part]),
                                                    np.concatenate([counts, np.ones(len(part), np.int64)]), 9)
        assert len(keys) <= 9
    assert {1, 2} <= set(keys.tolist())


def one_edit(left: str, right: str) -> bool:
    if len(left) > len(right):
        left, right = right, left
    start = 0
    while start < len(left) and left[start] == right[start]:
        start += 1
    return left != right and (left[start:] == right[start + 1:] or left[start + 1:] == right[start + 1:])


def expected_variants(texts: list[str | None]) -> dict[str, tuple]:
    counts = Counter(w for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: best[w] for w in best if words[best[w]] >= 5 * words[w]}
    result = {}
    for word, n in words.items():
        root = word
        while root in form:
            root = form[root]
        result[word] = (form.get(word), root, n, len(near[word]), words.get(form.get(word)))
    return result


def test_spelling_variants_match_all_pairs(spark):
    """Few letters and repeated bigrams make many near words and ties."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcÀé", (5, 3, 1, 1, 1), k=draw.randint(5, 8))) for _ in range(900)] + ["aaaaaa", "aaaaaaa", "aaabaaa"]
    texts = [" ".join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=400)) for _ in range(60)] + [None, "", "12 ABCABC, ×÷"]
    chain = [" ".join(["planets"] * 5 + ["planetz"] * 25 + ["planutz"] * 125 + ["plinutz"] * 625)]
    texts += chain
    found = spelling.spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = expected_variants(texts)
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected
    assert expected["planets"][1] == "plinutz" and sum(v[3] for v in expected.values()) > 500


def expected_phrases(docs: list[tuple], least: int, most: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + size]) for i in range(len(words)) for size in range(1, 6) if i + size <= len(words))
    found = defaultdict(list)
    frequent = {p: f for p, f in counts.items() if f >= least}
    inside = {(p[0], *p[i:j]) for p, f in frequent.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
              if j - i < len(p) - 1 and f >= frequent[(p[0], *p[i:j])]}
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and (lang, *words) not in inside:
            n = totals[lang]
            cuts = [(1000 * a * n // (counts[(lang, *words[:k])] * counts[(lang, *words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            found[lang].append((-score, -a, " ".join(words), a, counts[(lang, *words[:k])], counts[(lang, *words[k:])], n, score))
    return sorted((lang, rank, *row[2:]) for lang, rows in found.items() for rank, row in enumerate(sorted(rows)[:most], 1))


@pytest.mark.parametrize("block", [50, 500_000])
def test_collocations_match_brute_force(spark, block):
    draw = random.Random(4)
    words = ["the", "of", "New", "york", "über", "a-b", "x", "é"] + [f"w{i}" for i in range(30)]
    docs = [(" ".join(draw.choices(words, [9, 7, 3, 3, 2, 2, 1, 1] + [0.3] * 30, k=60)) + draw.choice([". ", "\n", "\t"])
             + "in the City of new york, the city\tof light", draw.choice(["en", "fr", None])) for _ in range(300)] + [(None, "en"), ("", "en")]
    frame = spark.createDataFrame(docs, "text string, lang string")
    found = collocations.collocations(frame, min_count=20, most=50, block_words=block)
    assert sorted(map(tuple, found.collect())) == expected_phrases(docs, 20, 50)


def test_scores_beyond_64_bits(spark):
    """The counts are made up; only their product matters."""
    row = spark.createDataFrame([(4 * 10**12, 9 * 10**12, 2, [5 * 10**12], [4 * 10**12 + 1])],
                                "f long, n long, length int, starts array<long>, ends array<long>")
    assert row.select(collocations.best_cut().alias("cut")).first().cut.score == 1000 * 4 * 9 * 10**24 // (5 * 10**12 * (4 * 10**12 + 1))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert exact_duplicates.exact_copies(empty).isEmpty() and exact_duplicates.drop_exact_copies(empty).isEmpty()
    assert spelling.spelling_variants(empty).isEmpty() and collocations.collocations(empty).isEmpty()
