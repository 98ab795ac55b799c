"""Overlaps, long texts and empty tables in the search for personal data."""

import random

from pyspark.ml.feature import VectorAssembler

from fleetscope.llm import personal_data

SPAN = "doc_id long, text_key long, kind string, start long, end long"


def test_overlaps_by_comparing_all_spans(spark):
    draw = random.Random(1)
    def spans(n):
        return [(draw.randrange(3), draw.randrange(2), draw.choice("ab"), at, at + draw.randint(1, 9)) for at in (draw.randrange(120) for _ in range(n))]
    base, others = spans(40), spans(150)
    got = personal_data.overlapping(spark.createDataFrame(others, SPAN), spark.createDataFrame(base, SPAN)).collect()
    assert sorted(map(tuple, got)) == sorted((*o, float(any(o[:2] == b[:2] and o[3] < b[4] and b[3] < o[4] for b in base))) for o in others)


def test_spans_in_all_parts_of_a_long_text_are_replaced(spark):
    # Addresses are made up for the test.
    words = ["\U0001F600" * 700, "a.b@mail.example", "x" * personal_data.BLOCK, "10.0.0.1", "é" * 3000] * 4
    frame = spark.createDataFrame([(1, " ".join(words), "own"), (2, "10.0.0.1", "own"), (3, None, None), (4, "", "")], "doc_id long, text string, spans string")
    got = {r["doc_id"]: r["text"] for r in personal_data.redacted(frame).collect()}
    assert got == {1: " ".join(words).replace("a.b@mail.example", "[EMAIL]").replace("10.0.0.1", "[IP]"), 2: "[IP]", 3: None, 4: ""}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.redacted(none).count() == 0 and personal_data.with_spans(none).count() == 0


def test_every_candidate_counts(spark, monkeypatch):
    # Made-up phone numbers, with and without the plus sign that the pattern asks for.
    rows = [(i, f"call {'+' if i % 2 else ''}{2 + i % 7} ({200 + i % 700}) 555-{1000 + i % 9000} now, order {10**7 + i * 7919 % 10**7} is ready") for i in range(25_000)]
    seen, chances = [], personal_data._chances
    monkeypatch.setattr(personal_data, "_chances", lambda counted: seen.append(counted) or chances(counted))
    got = personal_data.with_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert got.where("size(spans) = 0").count() == 0
    n = {r["respelled"]: r["n"] for r in seen[0].groupBy("respelled").sum("n").withColumnRenamed("sum(n)", "n").collect()}
    assert n == {False: 50_000, True: 25_000}  # each find has two other spellings


def test_chances_weigh_equal_candidates_by_their_number(spark):
    rows = [("9-9", named, respelled, float(respelled), n) for named, respelled, n in ((1.0, True, 100), (1.0, False, 100), (0.0, True, 100), (0.0, False, 10_000))]
    counted = spark.createDataFrame(rows, "form string, named double, respelled boolean, label double, n long").selectExpr(
        "*", "0D as luhn", "0D as letter_before", "0D as letter_after", "'9' as first")
    got = {(r["named"], r["respelled"]): round(r["chance"], 6) for r in personal_data._chances(counted).collect()}
    assert got == {(1.0, True): 1.0, (1.0, False): 1.0, (0.0, True): 1.0, (0.0, False): 0.0144}


def test_trees_may_split_at_values_that_one_row_has(spark):
    # Three of 60,000 rows are heavy and positive, each known by a feature of its own.
    flags = [f"double(id = {i}) as f{i}" for i in (7, 25_000, 59_000)]
    rows = spark.range(0, 60_000, 1, 4).selectExpr(*flags).selectExpr("*", "f7 + f25000 + f59000 as label").selectExpr("*", "1 + 999 * label as n")
    trees = personal_data._trees(VectorAssembler(inputCols=["f7", "f25000", "f59000"], outputCol="features").transform(rows), 3)
    assert all(x > 0 for x in trees.featureImportances.toArray())
