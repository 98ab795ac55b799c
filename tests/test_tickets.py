import pytest

from fleetscope.operators import tickets_sql
from fleetscope.plans import queries
from tests.oracle import assert_same

CASES = [
    ("ticket_ingest", tickets_sql.TICKET_INGEST_SQL),
    ("ticket_flow", tickets_sql.TICKET_FLOW_SQL),
    ("ticket_mttr", tickets_sql.TICKET_MTTR_SQL),
    ("ticket_sla_compliance", tickets_sql.TICKET_SLA_COMPLIANCE_SQL),
    ("ticket_zone_ranking", tickets_sql.TICKET_ZONE_RANKING_SQL),
    ("ticket_backlog", tickets_sql.TICKET_BACKLOG_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)


def test_zone_text_rules(spark):
    from pyspark.sql import functions as F
    from fleetscope.sources.tickets import zone_of
    # Made-up descriptions covering the marker variants.
    texts = ["Zona: 12", "ZONA:  007 x", "zona:5", "Zona 11 sem dois-pontos", "Zona：3", None, "a Zona:\t4 b Zona: 9"]
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    got = [r[0] for r in df.select(zone_of(F.col("d"))).collect()]
    assert got == [12, 7, 5, None, None, None, 4]


def test_raw_json_exports_read_like_parquet(spark, sf_dir, tmp_path):
    from fleetscope.sources.tickets import read_exports, ticket_ingest
    from fleetscope.sources.catalog import Tables
    path = str(tmp_path / "exports")
    Tables(spark, sf_dir).ticket_exports.write.json(path)
    got = sorted(map(tuple, ticket_ingest(read_exports(spark, path, fmt="json")).collect()))
    want = sorted(map(tuple, queries.ticket_ingest(spark, sf_dir).collect()))
    assert got == want
