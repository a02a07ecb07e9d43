"""Every exact query against the same query stated in DuckDB SQL.

Run on the sf0.01 tables and on the small tables full of odd rows (NULLs,
repeated rows, repeated keys).
"""

import os

import pytest

import oracle
from tidemark.plans import detail, form, health, loads, quality, totals

CASES = {
    "supermarket_health": (health.supermarket_health, health.health_score_sql(health.SUPERMARKET)),
    "hospital_health": (health.hospital_health, health.health_score_sql(health.HOSPITAL)),
    "hospital_metrics": (health.hospital_metrics, health.health_score_sql(health.HOSPITAL_FACT)),
    "restaurant_health": (health.restaurant_health, health.health_score_sql(health.RESTAURANT)),
    "uptrend_count": (detail.uptrend_count, detail.UPTREND_COUNT_SQL),
    "uptrend_ratio": (detail.uptrend_ratio, detail.UPTREND_RATIO_SQL),
    "activity_index": (detail.activity_index, detail.ACTIVITY_INDEX_SQL),
    "direction_counts": (detail.direction_counts, detail.DIRECTION_COUNTS_SQL),
    "breadth_index": (detail.breadth_index, detail.BREADTH_INDEX_SQL),
    "breadth_index_by_store": (detail.breadth_index_by_store, detail.BREADTH_INDEX_BY_STORE_SQL),
    "high_low_distance": (detail.high_low_distance, detail.HIGH_LOW_DISTANCE_SQL),
    "new_highs_lows": (detail.new_highs_lows, detail.NEW_HIGHS_LOWS_SQL),
    "entity_baseline": (detail.entity_baseline, detail.ENTITY_BASELINE_SQL),
    "entity_change": (detail.entity_change, detail.ENTITY_CHANGE_SQL),
    "entity_running_total": (detail.entity_running_total, detail.ENTITY_RUNNING_TOTAL_SQL),
    "department_activity_index": (detail.department_activity_index,
                                  detail.DEPARTMENT_ACTIVITY_INDEX_SQL),
    "momentum": (totals.momentum, totals.MOMENTUM_SQL),
    "relative_volatility": (totals.relative_volatility, totals.RELATIVE_VOLATILITY_SQL),
    "series_change": (totals.series_change, totals.SERIES_CHANGE_SQL),
    "rolling_mean_std": (totals.rolling_mean_std, totals.ROLLING_MEAN_STD_SQL),
    "rolling_pct_rank": (totals.rolling_pct_rank, totals.ROLLING_PCT_RANK_SQL),
    "rsi": (totals.rsi, totals.RSI_SQL),
    "ewm_mean": (totals.ewm_mean, totals.EWM_MEAN_SQL),
    "restated_daily_totals": (totals.restated_daily_totals, totals.RESTATED_DAILY_TOTALS_SQL),
    "summary_gap_days": (totals.summary_gap_days, totals.SUMMARY_GAP_DAYS_SQL),
    "match_sides": (form.match_sides, form.MATCH_SIDES_SQL),
    "recent_goals": (form.recent_goals, form.RECENT_GOALS_SQL),
    "cumulative_goal_diff": (form.cumulative_goal_diff, form.CUMULATIVE_GOAL_DIFF_SQL),
    "team_form": (form.team_form, form.TEAM_FORM_SQL),
    "team_form_current_names": (form.team_form_current_names, form.TEAM_FORM_CURRENT_NAMES_SQL),
    "team_latest_form": (form.team_latest_form, form.TEAM_LATEST_FORM_SQL),
    "top_form_teams": (form.top_form_teams, form.TOP_FORM_TEAMS_SQL),
    "team_season_summary": (form.team_season_summary, form.TEAM_SEASON_SUMMARY_SQL),
    "unknown_team_references": (form.unknown_team_references, form.UNKNOWN_TEAM_REFERENCES_SQL),
    "match_results_as_named": (form.match_results_as_named, form.MATCH_RESULTS_AS_NAMED_SQL),
    "duplicate_team_ids": (form.duplicate_team_ids, form.DUPLICATE_TEAM_IDS_SQL),
    "late_arrival_profile": (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
    "hot_entities": (quality.hot_entities, quality.HOT_ENTITIES_SQL),
    "repeated_deliveries": (quality.repeated_deliveries, quality.REPEATED_DELIVERIES_SQL),
    "daily_detail_totals": (quality.daily_detail_totals, quality.DAILY_DETAIL_TOTALS_SQL),
    "entity_volume_profile": (quality.entity_volume_profile, quality.ENTITY_VOLUME_PROFILE_SQL),
    "latest_daily_totals": (quality.latest_daily_totals, quality.LATEST_DAILY_TOTALS_SQL),
    "summary_detail_reconciliation": (quality.summary_detail_reconciliation,
                                      quality.SUMMARY_DETAIL_RECONCILIATION_SQL),
    "load_product_sales": (loads.load_product_sales, loads.LOAD_PRODUCT_SALES_SQL),
    "quarantine_product_sales": (loads.quarantine_product_sales, loads.QUARANTINE_PRODUCT_SALES_SQL),
    "load_patient_treatment": (loads.load_patient_treatment, loads.LOAD_PATIENT_TREATMENT_SQL),
    "load_treatment_fact": (loads.load_treatment_fact, loads.LOAD_TREATMENT_FACT_SQL),
    "load_dish_sales": (loads.load_dish_sales, loads.LOAD_DISH_SALES_SQL),
    "load_football_matches": (loads.load_football_matches, loads.LOAD_FOOTBALL_MATCHES_SQL),
    "load_football_teams": (loads.load_football_teams, loads.LOAD_FOOTBALL_TEAMS_SQL),
    "team_dimension_history": (loads.team_dimension_history, loads.TEAM_DIMENSION_HISTORY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, scale):
    root = os.path.join(data_root, scale)
    fn, sql = CASES[name]
    got = fn(spark, root).toPandas()
    want = oracle.run_sql(root, sql)
    cols = [c for c in want.columns if c in got.columns]
    assert len(cols) == len(want.columns)
    problems = oracle.mismatches(got, want, cols)
    assert not problems, "\n".join(problems)
