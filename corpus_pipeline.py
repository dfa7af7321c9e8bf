"""A training corpus from raw documents, one written table after another.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept.  ``run`` writes each stage's result as Parquet to the shared
folder and reads it back as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.decontamination import decontaminate
from quotelake.llm.mixing import mix_sources
from quotelake.llm.near_duplicates import drop_near_duplicates
from quotelake.llm.storage import read_corpus, stored
from quotelake.llm.tokens import tokenize_documents
from quotelake.llm.toxicity import drop_toxic


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_toxic(docs, read_corpus(spark, tables_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontaminate(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mix_sources(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return tokenize_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated_documents),
    ("source mix", mix_to_target_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the last one's result."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
