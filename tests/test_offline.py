import pytest

from fleetscope.operators import offline_sql
from fleetscope.plans import queries
from tests.oracle import assert_same

CASES = [
    ("offline_displays", offline_sql.OFFLINE_DISPLAYS_SQL),
    ("newly_offline", offline_sql.NEWLY_OFFLINE_SQL),
    ("offline_day_over_day", offline_sql.OFFLINE_DAY_OVER_DAY_SQL),
    ("incidents_day_over_day", offline_sql.INCIDENTS_DAY_OVER_DAY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same(getattr(queries, name)(spark, base), sql, base)
