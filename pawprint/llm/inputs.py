"""Reading documents and vectors, and storing an operator's intermediate tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawprint.sinks.temporary import stored
from pawprint.sources.tables import table_path

__all__ = ["read_documents", "stored", "tokenizer_file", "whole_texts"]

TOKENIZER_DIR = "TOKENIZER_DIR"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment names, the same on every machine."""
    return os.path.join(os.environ[TOKENIZER_DIR], name)


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` of every stored document."""
    return spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text")


def whole_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only, a null text read as empty; rows without an id are left out."""
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
