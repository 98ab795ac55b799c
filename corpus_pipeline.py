"""From raw documents to packed training sequences: five stages, each on what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import language, near_duplicates, packing, personal_data, water_filling
from fleetscope.llm.joins import join_ids
from fleetscope.llm.queries import tokenizer_path
from fleetscope.llm.storage import new_folder, written
from fleetscope.llm.text import word_count


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a language can be told; those without text or letters go.

    Where no document is labelled with its language, all documents with letters stay.
    """
    languages = language.learn(docs)
    if not languages.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_column(languages, F.col("text"))["lang"] != language.UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped")
    return join_ids(docs, dropped, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace e-mail and IP addresses, card and phone numbers by their kind."""
    return personal_data.redacted(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their weights."""
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return water_filling.repeated(docs, sizes, water_filling.cyclic_weights(sizes, (5.0, 2.0, 1.0)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
