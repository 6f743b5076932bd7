"""From raw documents to a tokenised training mix, stage by stage.

Each stage takes (spark, documents, data_dir), works on everything that the
stage before it kept, and returns the documents for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, language, mixing, secret_scan, simhash
from shopflow.session import new_workspace
from shopflow.sources.tables import read_table


def keep_known_languages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fit no language which the corpus itself is labelled with."""
    return language.keep_known_languages(documents, language.learn_languages(documents))


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows without an id stay. Rows that share one go only if none of them stands for its group.
    """
    groups = simhash.group_near_documents(documents).groupBy("doc_id").agg(F.max("component_id").alias("component_id"))
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def hide_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return secret_scan.redact_secrets(documents, secret_scan.learn_forest(documents))


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their shares."""
    return mixing.mix_documents(documents)


def tokenise(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts, and decode them again to show that nothing was lost.

    The processes that do this still hold models of the stages before, so they remember fewer words than they could,
    and none once a task is done.
    """
    columns = documents.select("doc_id", "source", "lang", "text")
    encoded = bpe.encode_and_decode(columns, bpe.default_tokenizer(), kept_units=120_000, keep=False)
    return encoded.select(
        "doc_id", "source", "lang", "token_ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("lossless")
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("secret removal", hide_secrets),
    ("source mixing", mix_sources),
    ("tokenisation", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result to shared storage."""
    documents = read_table(spark, data_dir, "documents")
    folder = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, data_dir).write.parquet(path := f"{folder}/{number}")
        documents = spark.read.parquet(path)
    return documents
