"""Joins of wide rows to many ids."""

import pytest
from pyspark.sql import functions as F

from fleetscope.llm import joins
from fleetscope.llm.storage import written


@pytest.mark.parametrize("most", [joins.BROADCAST_ROWS, 100])
def test_rows_meet_their_ids_however_many(spark, monkeypatch, most):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    rows = spark.createDataFrame([(i, f"text {i}") for i in [None, *range(-3000, 3000), 7]], "doc_id long, text string")
    few = written(spark.createDataFrame([(i, i % 5) for i in range(-9000, 9000, 3)], "doc_id long, part long"), "few")
    inner = joins.join_ids(rows, few, "doc_id")
    assert sorted(map(tuple, inner.collect())) == [(i, f"text {i}", i % 5) for i in range(-3000, 3000, 3)]
    anti = joins.join_ids(rows, few.select("doc_id"), "doc_id", "left_anti")
    assert sorted(map(tuple, anti.collect()), key=repr) == sorted(((i, f"text {i}") for i in [None, *range(-3000, 3000), 7] if i is None or i % 3), key=repr)


def test_many_ids_are_not_sent_to_every_executor(spark):
    rows = spark.range(10).withColumnRenamed("id", "doc_id")
    few = written(spark.range(150_000).withColumnRenamed("id", "doc_id"), "few")
    joined = joins.join_ids(rows, few, "doc_id")
    assert "SortMergeJoin" in joined._jdf.queryExecution().executedPlan().toString() and joined.count() == 10


def test_repeated_rows_are_not_sent_to_every_executor(spark):
    few = written(spark.range(1000).withColumnRenamed("id", "key"), "few")
    joined = joins.join_spread(spark.range(5000).selectExpr("id", "id % 2000 as key"), few, ["key"], F.col("id"))
    assert joined.count() == 3000 and "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
