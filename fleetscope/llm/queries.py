"""Each operator applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import (
    byte_shards,
    curve_search,
    language,
    line_frequency,
    near_duplicates,
    packing,
    personal_data,
    token_archive,
    url_filter,
    warc,
    water_filling,
)
from fleetscope.llm.storage import new_folder, written
from fleetscope.llm.text import word_count


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = written(table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mix = water_filling.mixed(docs, water_filling.cyclic_weights(docs, (5.0, 2.0, 1.0)))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return line_frequency.judge(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "words_removed")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of all documents with near-equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return byte_shards.shard_by_size(rows, ["doc_id"], "size", 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """The third of all documents that language identification does not learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document and the shares of all its languages."""
    docs = table(spark, folder, "documents")
    found = language.language_column(language.learn(docs.where(~is_held_out())), F.col("text"))
    return docs.select("doc_id", is_held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.languages")


def token_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in a token archive, read back from the archive."""
    path = new_folder(spark, "tokens")
    token_archive.write_archive(table(spark, folder, "documents"), path, tokenizer_path(), end_id=2)
    return token_archive.with_global_start(token_archive.read_archive(spark, path))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"), tokenizer_path())


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record in a WARC archive, read back from the archive."""
    path = new_folder(spark, "warc")
    warc.write_archives(table(spark, folder, "pages"), path)
    page = lambda c: F.regexp_extract(c, "([0-9-]+)>$", 1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).where("gap is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 4-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), width=4, percent=85)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return curve_search.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how many checked finds of each kind."""
    found = personal_data.with_spans(table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda x: x["base"])
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    kinds = F.transform(base, lambda x: x["kind"])
    count = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return found.select("row.doc_id", *(count(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(text(base), 256).alias("base_sha256"), text("spans").alias("spans"))


#: Sites that a crawl leaves out or takes back in: host, path and verdict.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page, and the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules).select("row.page_id", "host", "path", "rule", "verdict")
