from fleetscope.operators import gaps_sql
from fleetscope.plans import queries
from tests.oracle import assert_same


def test_downtime_gaps_matches_sql(spark, sf_dir):
    assert_same(queries.downtime_gaps(spark, sf_dir), gaps_sql.DOWNTIME_GAPS_SQL, sf_dir)


def test_outage_episodes_matches_sql(spark, sf_dir):
    assert_same(queries.outage_episodes(spark, sf_dir), gaps_sql.OUTAGE_EPISODES_SQL, sf_dir)
