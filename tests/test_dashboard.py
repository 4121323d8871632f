from conftest import assert_same_rows

from spantide.plans import dashboard


def test_service_stats_matches_sql(spark, sf01, duck):
    got = dashboard.service_stats(spark, sf01)
    expected = duck.execute(dashboard.SERVICE_STATS_SQL).df()
    assert_same_rows(got, expected)
