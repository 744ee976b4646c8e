"""Physical-plan checks: filters reach the scan, one shuffle over raw readings, no
cartesian products and no row-at-a-time Python functions in the hot path."""

import pytest

from wattsight.plans import carbon, consumption, demand_response, fraud, gold, readings, telemetry
from wattsight.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_hourly_pushes_filters_and_shuffles_readings_once(spark, sf001):
    t = Tables(spark, sf001)
    df = consumption.silver_hourly_frame(t.site_loads, t.market_prices)
    plan = plan_text(df)
    assert "consumption_mw" in plan
    scan = [line for line in plan.splitlines() if "site_loads" in line]
    assert scan and all("GreaterThanOrEqual(consumption_mw,0.0)" in line for line in scan)
    # One exchange over the readings (the other is the small price aggregate).
    assert plan.count("hashpartitioning(site_id") == 1


@pytest.mark.parametrize("job", [
    consumption.silver_enriched, gold.curtailment_opportunities, demand_response.price_signals,
    fraud.meter_profiles, fraud.segment_profile, carbon.carbon_emissions, readings.gap_fill,
    telemetry.solar_zone_stats, telemetry.methane_stability,
], ids=lambda f: f.__name__)
def test_no_cartesian_product_or_row_python(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_enriched_windows_share_one_sort(spark, sf001):
    plan = plan_text(consumption.silver_enriched_frame(Tables(spark, sf001)))
    assert plan.count("Window [") <= 2


def test_context_and_gap_filling_shuffle_readings_once(spark, sf001):
    for job in (demand_response.hourly_site_context, readings.gap_fill):
        plan = plan_text(job(spark, sf001))
        assert plan.count("REPARTITION_BY_COL") == 1
        assert len([line for line in plan.splitlines() if "FileScan" in line and "site_loads" in line]) == 1


def test_recent_events_are_filtered_before_the_shuffle(spark, sf001):
    recent = telemetry.recent_events(spark, sf001, "wind", 30)
    lines = plan_text(recent).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Filter" in line and "Timestamp" in line and "<=" in line for line in lines[shuffle:])
    everything = telemetry.events(spark, sf001, "wind")
    last = everything.agg({"event_ts": "max"}).first()[0]
    near = everything.where(f"event_ts > timestamp'{last}' - interval 30 minutes")
    assert 0 < recent.count() == near.count() < everything.count()
