"""Each job against its stored SQL statement (DuckDB over the same Parquet tables)."""

import pytest
from conftest import assert_matches_sql

from wattsight.plans import carbon, consumption, demand_response, fraud, gold, readings, statement

JOBS = {
    "silver_hourly": consumption.silver_hourly,
    "silver_enriched": consumption.silver_enriched,
    "bronze_quality_profile": consumption.bronze_quality_profile,
    "cleaning_report": consumption.cleaning_report,
    "top_consumers": gold.top_consumers,
    "hourly_profile": gold.hourly_profile,
    "maintenance_impact": gold.maintenance_impact,
    "weather_bands": gold.weather_bands,
    "anomaly_context": gold.anomaly_context,
    "cyclic_profile": gold.cyclic_profile,
    "price_crosstab": gold.price_crosstab,
    "slot_baseline": gold.slot_baseline,
    "fleet_breakdown": gold.fleet_breakdown,
    "sigma_outliers": gold.sigma_outliers,
    "gold_by_type": gold.gold_by_type,
    "curtailment_opportunities": gold.curtailment_opportunities,
    "curtailment_running_total": gold.curtailment_running_total,
    "harmonize_production": carbon.harmonize_production,
    "carbon_emissions": carbon.carbon_emissions,
    "daily_emissions": carbon.daily_emissions,
    "renewable_share": carbon.renewable_share,
    "target_compliance": carbon.target_compliance,
    "supply_demand_ratio": carbon.supply_demand_ratio,
    "renewable_coverage": carbon.renewable_coverage,
    "hourly_site_context": demand_response.hourly_site_context,
    "price_signals": demand_response.price_signals,
    "baseline_anomalies": demand_response.baseline_anomalies,
    "dr_signal_summary": demand_response.dr_signal_summary,
    "demand_response_alerts": demand_response.demand_response_alerts,
    "zero_meters": fraud.zero_meters,
    "segment_profile": fraud.segment_profile,
    "suspect_shortlist": fraud.suspect_shortlist,
    "meter_profiles": fraud.meter_profiles,
    "substation_losses": fraud.substation_losses,
    "worst_substations": fraud.worst_substations,
    "network_action_plan": fraud.network_action_plan,
    "registered_readings": readings.registered_readings,
    "threshold_breaches": readings.threshold_breaches,
    "gap_fill": readings.gap_fill,
    "calendar_dimension": readings.calendar_dimension,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_statement(spark, sf001, name):
    assert_matches_sql(JOBS[name](spark, sf001), sf001, statement(name))


@pytest.mark.parametrize("name", ["silver_enriched", "meter_profiles", "gap_fill", "price_signals", "segment_profile"])
def test_job_matches_statement_on_odd_rows(spark, name):
    import os
    from conftest import data_root
    odd = os.path.join(data_root(), "odd")
    assert_matches_sql(JOBS[name](spark, odd), odd, statement(name))


TELEMETRY = {
    "wind_health": "wind_health", "wind_efficiency": "wind_efficiency", "limit_exceedances": "limit_exceedances",
    "solar_risk": "solar_risk", "solar_timeline": "solar_timeline", "solar_performance_ratio": "solar_performance_ratio",
    "biogas_zones": "biogas_zones", "biogas_risk": "biogas_risk", "biogas_timeline": "biogas_timeline",
    "methane_stability": "methane_stability", "device_liveness": "device_liveness",
    "biogas_extremes": "biogas_extremes", "biogas_health": "biogas_health",
    "solar_capacity_factor": "solar_capacity_factor", "anomaly_breakdown": "anomaly_breakdown",
    "available_backup": "available_backup", "solar_extremes": "solar_extremes",
    "solar_output_stability": "solar_output_stability", "regular_wind_series": "regular_wind_series",
    "wind_recent_stats": "wind_recent_stats", "solar_zone_stats": "solar_zone_stats",
}


@pytest.mark.parametrize("name", sorted(TELEMETRY))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_telemetry_job_matches_statement(spark, name, folder):
    import os
    from conftest import data_root
    from wattsight.plans import telemetry
    base = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(telemetry, name)(spark, base), base, statement(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_battery_dispatch_matches_statement(spark, folder):
    import os
    from conftest import data_root
    base = os.path.join(data_root(), folder)
    assert_matches_sql(demand_response.battery_dispatch(spark, base), base, statement("battery_dispatch"))


def test_temporal_split_matches_statement(spark, sf001):
    from wattsight.plans import forecast
    assert_matches_sql(forecast.temporal_split(spark, sf001), sf001, statement("temporal_split"))


@pytest.mark.parametrize("name", ["wind_minute_stats", "wind_trailing_status", "stream_alerts", "sudden_drops"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_job_matches_statement(spark, name, folder):
    import os
    from conftest import data_root
    from wattsight.streaming import jobs
    base = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(jobs, name)(spark, base), base, statement(name))
