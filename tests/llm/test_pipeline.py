"""The stages of the corpus pipeline, one after the other, with rows added that each has to drop or keep."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tessera.llm.words import documents
from tessera.session import materialize
from tests.conftest import data_dir


def test_stages_drop_what_they_should(spark):
    root = data_dir("sf0.001")
    docs = documents(spark, root)
    clean = docs.where("length(text) between 500 and 3000").orderBy("doc_id").limit(3).collect()
    item = spark.read.parquet(f"{root}/benchmark.parquet").first().text
    # Made-up rows: a null text, an exact copy, a copy with a changed word, and a text that holds a benchmark item.
    words = clean[1].text.split()
    words[5] = "changed"
    added = [(10**9, None), (10**9 + 1, clean[0].text), (10**9 + 2, " ".join(words)), (10**9 + 3, f"{clean[2].text} {item}")]
    rows = spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in added], docs.schema)
    docs = materialize(docs.unionByName(rows))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, root))
        assert result.columns == docs.columns
        kept[name] = {r.doc_id for r in result.select("doc_id").collect()}
        assert kept[name] <= {r.doc_id for r in docs.select("doc_id").collect()} and kept[name]
        docs = result
    assert 10**9 in kept["decontamination"]
    assert not {10**9 + 1, 10**9 + 2} & kept["near_duplicates"]
    assert 10**9 + 3 not in kept["decontamination"]


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES) - 1))
def test_stages_take_an_empty_table(spark, number):
    root = data_dir("sf0.001")
    empty = documents(spark, root).limit(0)
    assert corpus_pipeline.STAGES[number][1](spark, empty, root).count() == 0
