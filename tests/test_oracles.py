"""Each query compared with its reference SQL, on the scale-0.01 tables and the odd-rows copy."""

import pytest

from clickwise.plans import click_jobs as C
from clickwise.plans import log_reports as L
from clickwise.plans import log_reports_sql as LS
from clickwise.plans import run_reports as R
from clickwise.plans import run_reports_sql as RS
from compare import assert_same

CASES = [
    ("ctr_by_event_hour", L.ctr_by_event_hour, LS.CTR_BY_EVENT_HOUR_SQL),
    ("ctr_by_hour_and_weekday", L.ctr_by_hour_and_weekday, LS.CTR_BY_HOUR_AND_WEEKDAY_SQL),
    ("ctr_by_category_value", L.ctr_by_category_value, LS.CTR_BY_CATEGORY_VALUE_SQL),
    ("ctr_by_device", L.ctr_by_device, LS.CTR_BY_DEVICE_SQL),
    ("ctr_by_ad_size", L.ctr_by_ad_size, LS.CTR_BY_AD_SIZE_SQL),
    ("top_sites_by_impressions", L.top_sites_by_impressions, LS.TOP_SITES_BY_IMPRESSIONS_SQL),
    ("class_balance_by_day", L.class_balance_by_day, LS.CLASS_BALANCE_BY_DAY_SQL),
    ("unseen_category_rate", L.unseen_category_rate, LS.UNSEEN_CATEGORY_RATE_SQL),
    ("category_drift", L.category_drift, LS.CATEGORY_DRIFT_SQL),
    ("table_overview", L.table_overview, LS.TABLE_OVERVIEW_SQL),
    ("label_distribution", L.label_distribution, LS.LABEL_DISTRIBUTION_SQL),
    ("column_quality_report", L.column_quality_report, LS.COLUMN_QUALITY_REPORT_SQL),
    ("late_arrival_report", L.late_arrival_report, LS.LATE_ARRIVAL_REPORT_SQL),
    ("category_cardinality", L.category_cardinality, LS.CATEGORY_CARDINALITY_SQL),
    ("numeric_profile", L.numeric_profile, LS.NUMERIC_PROFILE_SQL),
    ("require_columns", L.require_columns, LS.REQUIRE_COLUMNS_SQL),
    ("cast_numerics", L.cast_numerics, LS.CAST_NUMERICS_SQL),
    ("fill_categoricals", L.fill_categoricals, LS.FILL_CATEGORICALS_SQL),
    ("prepare_impressions", L.prepare_impressions, LS.PREPARE_IMPRESSIONS_SQL),
    ("filter_label", L.filter_label, LS.FILTER_LABEL_SQL),
    ("time_features", L.time_features, LS.TIME_FEATURES_SQL),
    ("scoring_time_features", L.scoring_time_features, LS.SCORING_TIME_FEATURES_SQL),
    ("dedupe_impressions", L.dedupe_impressions, LS.DEDUPE_IMPRESSIONS_SQL),
    ("quarantine_bad_impressions", L.quarantine_bad_impressions, LS.QUARANTINE_BAD_IMPRESSIONS_SQL),
    ("sample_rows", L.sample_rows, LS.SAMPLE_ROWS_SQL),
    ("sampled_ctr_estimate", L.sampled_ctr_estimate, LS.SAMPLED_CTR_ESTIMATE_SQL),
    ("train_val_split", L.train_val_split, LS.TRAIN_VAL_SPLIT_SQL),
    ("training_side_metrics", C.training_side_metrics, LS.TRAINING_SIDE_METRICS_SQL),
    ("impression_history", L.impression_history, LS.IMPRESSION_HISTORY_SQL),
    ("class_balance", L.class_balance, LS.CLASS_BALANCE_SQL),
    ("class_weights", L.class_weights, LS.CLASS_WEIGHTS_SQL),
    ("roc_auc", L.roc_auc, LS.ROC_AUC_SQL),
    ("build_impressions_view", L.build_impressions_view, LS.BUILD_IMPRESSIONS_VIEW_SQL),
    ("filter_runs_by_tag", R.filter_runs_by_tag, RS.FILTER_RUNS_BY_TAG_SQL),
    ("flatten_runs", R.flatten_runs, RS.FLATTEN_RUNS_SQL),
    ("latest_run_records", R.latest_run_records, RS.LATEST_RUN_RECORDS_SQL),
    ("resolve_trial_config", R.resolve_trial_config, RS.RESOLVE_TRIAL_CONFIG_SQL),
    ("build_leaderboard", R.build_leaderboard, RS.BUILD_LEADERBOARD_SQL),
    ("top_runs", R.top_runs, RS.TOP_RUNS_SQL),
    ("best_trial_per_sweep", R.best_trial_per_sweep, RS.BEST_TRIAL_PER_SWEEP_SQL),
    ("sweep_progress", R.sweep_progress, RS.SWEEP_PROGRESS_SQL),
    ("param_effect_summary", R.param_effect_summary, RS.PARAM_EFFECT_SUMMARY_SQL),
    ("grid_search_trials", R.grid_search_trials, RS.GRID_SEARCH_TRIALS_SQL),
    ("resume_grid_sweep", R.resume_grid_sweep, RS.RESUME_GRID_SWEEP_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, query, sql):
    assert_same(query(spark, odd), odd, sql)
