"""Each stage of the pipeline against plain Python over the same rows, and all of them in a row."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetscope.llm.queries import tokenizer_path
from tests.llm.data import SCHEMA, documents, empty, rows
from tests.llm.test_documents import groups_by_hand


def in_order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_texts_stay_where_no_language_is_labelled(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    got = corpus_pipeline.identify_language(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(r["doc_id"] for r in got.collect()) == [r[0] for r in rows() if any(c.isalpha() for c in r[1] or "")]


def test_texts_with_letters_pass_the_language_stage(spark):
    got = corpus_pipeline.identify_language(spark, documents(spark), "").collect()
    assert in_order(got) == in_order(r for r in rows() if any(c.isalpha() for c in r[1] or ""))


def test_one_document_of_each_group_stays(spark):
    first = {i for i, _, group in groups_by_hand([r[:2] for r in rows()], 5, 80) if i == group}
    got = corpus_pipeline.drop_near_duplicates(spark, documents(spark), "").collect()
    assert in_order(got) == in_order(r for r in rows() if r[0] in first) and len(first) < len(rows())


def test_personal_data_is_replaced_and_nothing_else(spark):
    # Made-up addresses in a few of the texts.
    texts = [(*r[:1], f"{r[1]} me{r[0]}@mail.example 10.0.0.{r[0]}", *r[2:]) if r[1] and r[0] % 7 == 0 else r for r in rows()]
    got = corpus_pipeline.redact_personal_data(spark, spark.createDataFrame(texts, SCHEMA), "").collect()
    clean = lambda t: t and re.sub(r"10\.0\.0\.\d+", "[IP]", re.sub(r"me\d+@mail\.example", "[EMAIL]", t))
    assert in_order(got) == in_order((r[0], clean(r[1]), *r[2:]) for r in texts)


def test_sources_are_mixed_from_whole_rows(spark):
    got = corpus_pipeline.mix_sources(spark, documents(spark), "")
    assert got.columns == documents(spark).columns
    taken, all_rows = Counter(map(tuple, got.collect())), set(rows())
    assert set(taken) <= all_rows and max(taken.values()) == 2
    words = lambda counts: sum(n * len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r, n in counts.items())
    longest = max(words({r: 1}) for r in all_rows)
    assert abs(words(taken) - 1.5 * words(dict.fromkeys(all_rows, 1))) <= longest


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, stage):
    assert stage(spark, empty(spark), "").count() == 0


def test_all_stages_in_a_row(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    first = {i for i, _, group in groups_by_hand([r[:2] for r in rows() if any(c.isalpha() for c in r[1] or "")], 5, 80) if i == group}
    length, sequences = Counter(), defaultdict(list)
    for r in packed:
        length[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    tokenizer = Tokenizer.from_file(tokenizer_path())
    texts = {r[0]: r[1] for r in rows()}
    assert set(length) <= first
    for doc_id, n in length.items():
        once = len(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids) + 1
        assert n in (once, 2 * once)
    for pieces in sequences.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at <= 4096
