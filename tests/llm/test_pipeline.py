"""Every stage of the corpus pipeline on made-up documents with awkward columns, and on none."""

from __future__ import annotations

import pytest

import corpus_pipeline
from epipanel.llm.tables import table

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, quality_score string, "
           "spans string, copy string, component_id string, size string")
EXTRA = ("q", "s", "c", "g", "z")


@pytest.fixture(scope="module")
def documents(spark, data_root):
    """Good documents of the tables; then a copy, a leak, personal data, and rows of nulls."""
    data = f"{data_root}/sf0.001"
    good = table(spark, data, "labels").where("quality = 1").select("doc_id")
    texts = [r.text for r in table(spark, data, "documents").join(good, "doc_id").where(
        "length(text) between 400 and 3000 and not text rlike '[0-9@]'").orderBy("doc_id").limit(6).collect()]
    item = table(spark, data, "benchmark").where("length(text) > 200").orderBy("item_id").first().text
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [(10, texts[0]), (11, f"{texts[1]} {item} {texts[2]}"),
             (12, f"{texts[3][::-1]} {texts[4]} Write to jo@example.org soon."), (13, None), (14, "")]
    return data, spark.createDataFrame(
        [(i, text, None, "web" if i % 2 else None, len(text or ""), *EXTRA) for i, text in rows], COLUMNS)


def test_each_stage_keeps_columns_and_does_its_work(spark, documents):
    data, docs = documents
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, data)
        rows = after.collect()
        extra = ["copy_2"] if name.startswith("mixing") else []
        assert sorted(after.columns) == sorted(docs.columns + extra)
        assert all((r.quality_score, r.spans, r["copy"], r.component_id, r["size"]) == EXTRA for r in rows)
        left[name] = {r.doc_id: r.text for r in rows}
    every = set(left["personal data"])
    assert left["n-gram Jaccard join"].keys() == every - {10}
    assert left["benchmark decontamination"].keys() == every - {11}
    assert "jo@example.org" not in left["personal data"][12] and "[EMAIL] soon." in left["personal data"][12]
    assert {0, 1, 2} <= left["quality classifier"].keys()
    assert not {13, 14} & left["mixing sources to target weights"].keys()


def test_stages_without_documents(spark, documents):
    data, docs = documents
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data).collect() == []
