"""The corpus pipeline from end to end, and its stages on tables with clashing columns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


# Texts, people and insults are made up for the test.
@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw = random.Random(12)
    words = {lang: ["".join(draw.choice(letters) for _ in range(4)) for _ in range(80)] for lang, letters in (("aa", "abcde"), ("bb", "vwxyz"))}
    rows, labels = [], []
    for k in range(120):
        lang = ("aa", "bb")[k % 2]
        text = " ".join(draw.choice(words[lang]) for _ in range(40))
        toxic = k % 6 == 5
        rows.append((k, text + " you grobnik" * toxic, lang))
        labels.append((k, int(toxic)))
    rows += [(200, rows[0][1] + " more", "aa"), (201, None, None), (202, "12 34", None), (203, "Write to jo@mail.example.com, " + rows[2][1], "aa"), (None, rows[4][1], "aa")]
    folder = str(tmp_path_factory.mktemp("pipeline"))
    docs = spark.createDataFrame([(k, text, lang, "made up", len(text or "")) for k, text, lang in rows], COLUMNS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_pipeline_keeps_clean_documents_once(spark, tables):
    folder, _ = tables
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed >= {k for k in range(120) if k % 6 != 5 and k != 2}
    assert not packed & {k for k in range(120) if k % 6 == 5} and not packed & {200, 201, 202, None}
    assert len(packed & {2, 203}) == 1


def test_stages_leave_clashing_columns_alone(spark, tables):
    folder, docs = tables
    names = ["score", "lang_pred", "toxicity", "spans", "ordered", "base_spans", "kept_text", "column_1", "a.b"]
    wide = docs.select(*[F.concat(F.lit(f"{name} "), F.col("doc_id").cast("string")).alias(name) for name in names], *docs.columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, wide, folder)
        assert found.columns == wide.columns
        rows = found.where("doc_id IS NOT NULL").collect()
        assert len(rows) > 90 and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names)
        assert stage(spark, wide.limit(0), folder).count() == 0
