"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a written
table, and returns a DataFrame; ``run`` writes every stage's result to the
shared checkpoint folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivalry.llm.common import read_table, row_key
from rivalry.llm.decontamination import benchmark_overlaps
from rivalry.llm.lines import drop_repeated_lines
from rivalry.llm.near_duplicates import keep_representatives
from rivalry.llm.packing import pack_documents
from rivalry.llm.toxicity import fit_toxicity
from rivalry.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the table ``labels``, does not reject."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(model.score(F.col("text")) < 0.5)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with one copy left of every line that repeats; ``n_chars`` follows the text."""
    kept = drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = F.when(F.col("n_dropped_lines") > 0, F.char_length("text").cast(kind)).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", changed)
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return keep_representatives(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the table ``benchmark``."""
    found = benchmark_overlaps(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("key").alias("_key")).distinct()
    return docs.join(found, row_key("doc_id", "text") == F.col("_key"), "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4,096 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
