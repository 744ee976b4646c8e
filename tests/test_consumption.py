from conftest import assert_matches_sql

from wattsight.plans import statement
from wattsight.plans import consumption


def test_silver_hourly_matches_statement(spark, sf001):
    assert_matches_sql(consumption.silver_hourly(spark, sf001), sf001, statement("silver_hourly"))
