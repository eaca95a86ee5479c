"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)`` and returns what it keeps; the stage after it
reads that back from Parquet. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.llm import languages, packing, private_data, shingle_join, toxicity
from pawprint.llm.inputs import stored, tokenizer_file
from pawprint.sources.tables import table_path

# Columns that the stages read; the others pass through them.
READ = ("doc_id", "text", "lang")
# Near copies share this many percent of their runs of so many words.
COPY_WORDS = 5
COPY_PERCENT = 80


def _beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``stage`` while the columns that it doesn't read have names that it can't use itself."""
    names = {c: c if c in READ else f"column_{k}" for k, c in enumerate(docs.columns)}
    renamed = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()])
    return stage(renamed).select(*[F.col(name).alias(c) for c, name in names.items()])


def keep_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter."""
    model = languages.learn(docs)
    return _beside(docs, lambda own: languages.predict(own, model).where(F.col("lang_pred") != languages.UNKNOWN))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold."""
    labels = spark.read.parquet(table_path(source_dir, "labels"))
    model = toxicity.learn(docs, labels)
    return _beside(docs, lambda own: toxicity.score(own, model).where(F.col("toxicity") < toxicity.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies; rows that share an id stay or go together."""
    classes = shingle_join.similarity_classes(docs, words=COPY_WORDS, percent=COPY_PERCENT)
    copies = classes.where(F.col("component_id") != F.col("doc_id")).select("doc_id")
    return _beside(docs, lambda own: own.join(copies, "doc_id", "left_anti"))


def redact_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and bring their lengths up to date."""
    changed = _beside(docs, lambda own: private_data.redact(private_data.find_spans(own)))
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Give every document with an id its place in a training sequence."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("keep_languages", keep_languages),
    ("drop_toxic", drop_toxic),
    ("drop_near_copies", drop_near_copies),
    ("redact_private_data", redact_private_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the stored documents; returns the packing of what was kept."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
