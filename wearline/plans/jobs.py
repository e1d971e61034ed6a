"""Batch jobs: each reads the tables it needs from a data folder and returns its result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet
dataset per table (``telemetry.parquet``, ``tool_runs.parquet`` and so on).
Jobs that consume clean readings derive them from raw telemetry in the same
plan (:func:`clean`), so each job's work grows with the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import forecasts as fc
from wearline.operators import lifecycle as lc
from wearline.operators import profile as pf
from wearline.operators.features import build_feature_table
from wearline.operators.health import band_transitions, degradation_onset, fleet_health_index, health_readings
from wearline.operators.ingest import clean_readings, ingest_telemetry, validation_reason
from wearline.operators.oee import oee_bridge, oee_impact_report
from wearline.operators.physics import run_physics
from wearline.operators.registry import run_history, tool_runs_current, validate_tool_runs
from wearline.operators.status import latest_unit_status, machine_health_summary
from wearline.schemas import FEATURE_BASE_COLUMNS, TELEMETRY_COLUMNS
from wearline.sources.tables import read_table


def raw_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings of the folder's raw telemetry."""
    return ingest_telemetry(raw_telemetry(spark, data_dir)).clean


def shared_clean(spark: SparkSession, data_dir: str, columns: list[str] = TELEMETRY_COLUMNS) -> DataFrame:
    """Clean readings, published once as a Parquet table that the job's branches read.

    For jobs that read the clean readings in several branches (windows, per-run
    aggregates joined back, segment statistics): each branch reads only its own
    columns, and the raw feed is deduplicated once. Only the given ``columns`` are shuffled and written.
    """
    return publish(spark, clean_readings(raw_telemetry(spark, data_dir), columns), "clean-readings")


def last_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's highest cycle, from two columns of the valid raw readings."""
    raw = raw_telemetry(spark, data_dir)
    return lc.last_cycles(raw.filter(validation_reason(raw).isNull()))


def current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return tool_runs_current(read_table(spark, data_dir, "tool_runs"))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rul_forecasts")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature_table(spark, data_dir)


def _feature_table(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Features of clean readings, and ``more`` of their columns."""
    readings = shared_clean(spark, data_dir, [*FEATURE_BASE_COLUMNS, *more])
    return build_feature_table(readings, keep=more, store=lambda lookup: publish(spark, lookup, "segments"))


def publish(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table in a new run folder under the checkpoint folder and return the written table."""
    from wearline.session import work_dir

    path = f"{work_dir(spark, name)}/{name}"
    df.write.mode("overwrite").format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def publish_json(spark: SparkSession, records: list[dict], name: str) -> None:
    """Write a few small records (run counts, reports) as JSON in a new run folder."""
    from wearline.session import work_dir

    spark.createDataFrame(records).coalesce(1).write.mode("overwrite").json(f"{work_dir(spark, name)}/{name}")


# --- ingest, registry ---------------------------------------------------------


def telemetry_ingest_job(spark, data_dir):
    """Publish the clean reading table and the quarantine, with the run's row counts."""
    from wearline.session import work_dir

    result = ingest_telemetry(raw_telemetry(spark, data_dir))
    folder = work_dir(spark, "clean-readings")
    result.write(f"{folder}/clean", f"{folder}/quarantine")
    published = spark.read.schema(result.clean.schema).parquet(f"{folder}/clean")
    publish_json(spark, [result.counts(kept=published.count())], "ingest-counts")
    return published


def tool_runs_merge_job(spark, data_dir):
    from wearline.operators.registry import merge_tool_runs

    return publish(spark, merge_tool_runs(None, read_table(spark, data_dir, "tool_runs")), "tool-runs-current")


def run_history_versions_job(spark, data_dir):
    return publish(spark, run_history(read_table(spark, data_dir, "tool_runs")), "tool-runs-history")


def tool_runs_validation_job(spark, data_dir):
    return publish(spark, validate_tool_runs(read_table(spark, data_dir, "tool_runs")), "tool-runs-quarantine")


# --- features and health -----------------------------------------------------


def build_feature_table_job(spark, data_dir):
    """Publish the feature table and its report (rows, runs, columns, added columns)."""
    from wearline.operators.features import feature_report

    table = publish(spark, features(spark, data_dir), "feature-table")
    report = feature_report(TELEMETRY_COLUMNS, table)
    publish_json(spark, [{**report, "added_columns": ",".join(report["added_columns"])}], "feature-report")
    return table


def fleet_health_index_job(spark, data_dir):
    return publish(spark, fleet_health_index(shared_clean(spark, data_dir)), "health")


def health_band_transitions_job(spark, data_dir):
    return band_transitions(fleet_health_index(shared_clean(spark, data_dir)))


def degradation_onset_job(spark, data_dir):
    c = shared_clean(spark, data_dir)
    return degradation_onset(c, fleet_health_index(c))


# --- physics and labels --------------------------------------------------------


def cutting_speed_job(spark, data_dir):
    return run_physics(current_runs(spark, data_dir)).select("unit_id", "cutting_speed_m_min")


def taylor_tool_life_job(spark, data_dir):
    return run_physics(current_runs(spark, data_dir)).select("unit_id", "cutting_speed_m_min", "tool_life_min")


def planned_life_cycles_job(spark, data_dir):
    return run_physics(current_runs(spark, data_dir)).select("unit_id", "tool_life_min", "planned_cycles")


def nominal_wear_curve_job(spark, data_dir):
    return lc.nominal_wear_curve(clean(spark, data_dir), last_cycles(spark, data_dir))


def nominal_sensor_response_job(spark, data_dir):
    runs, last = current_runs(spark, data_dir), last_cycles(spark, data_dir)
    return lc.nominal_sensor_response(clean(spark, data_dir), runs, last)


def wear_state_label_job(spark, data_dir):
    return lc.wear_state_labels(clean(spark, data_dir))


def rul_label_job(spark, data_dir):
    return lc.rul_labels(clean(spark, data_dir), current_runs(spark, data_dir), last_cycles(spark, data_dir))


def rul_label_audit_job(spark, data_dir):
    c = clean(spark, data_dir)
    return lc.rul_label_audit(c, lc.rul_labels(c, current_runs(spark, data_dir), last_cycles(spark, data_dir)))


def state_label_codes_job(spark, data_dir):
    return lc.state_label_codes(clean(spark, data_dir))


def unit_trajectory_job(spark, data_dir, unit_id: int | None = None):
    return lc.unit_trajectory(clean(spark, data_dir), unit_id)


# --- run and machine summaries ----------------------------------------------


def unit_life_summary_job(spark, data_dir):
    return lc.unit_life_summary(clean(spark, data_dir), current_runs(spark, data_dir))


def tool_life_vs_taylor_job(spark, data_dir):
    return lc.tool_life_vs_taylor(clean(spark, data_dir), current_runs(spark, data_dir))


def tool_life_by_material_job(spark, data_dir):
    runs = current_runs(spark, data_dir)
    return lc.tool_life_by_material(lc.tool_life_vs_taylor(clean(spark, data_dir), runs), runs)


def line_failure_counts_job(spark, data_dir):
    return lc.line_failure_counts(current_runs(spark, data_dir))


def setup_mismatch_report_job(spark, data_dir):
    return lc.setup_mismatch_report(clean(spark, data_dir), current_runs(spark, data_dir))


def latest_unit_status_job(spark, data_dir):
    health = health_readings(shared_clean(spark, data_dir))
    return latest_unit_status(health, forecasts(spark, data_dir), current_runs(spark, data_dir))


def machine_health_summary_job(spark, data_dir):
    runs = current_runs(spark, data_dir)
    status = latest_unit_status(health_readings(shared_clean(spark, data_dir)), forecasts(spark, data_dir), runs)
    return machine_health_summary(status, runs)


# --- forecasts ----------------------------------------------------------------


def forecast_vs_actual_job(spark, data_dir):
    return fc.forecast_vs_actual(forecasts(spark, data_dir), clean(spark, data_dir))


def forecast_regression_metrics_job(spark, data_dir):
    return fc.regression_metrics(forecast_vs_actual_job(spark, data_dir))


def forecast_error_by_horizon_job(spark, data_dir):
    return fc.error_by_horizon(forecast_vs_actual_job(spark, data_dir))


def forecast_drift_by_month_job(spark, data_dir):
    return fc.drift_by_month(forecast_vs_actual_job(spark, data_dir), forecasts(spark, data_dir))


def _cells(spark, data_dir):
    return fc.confusion_matrix(fc.state_pairs(forecasts(spark, data_dir), clean(spark, data_dir)))


def forecast_confusion_matrix_job(spark, data_dir):
    return _cells(spark, data_dir)


def forecast_per_class_report_job(spark, data_dir):
    return fc.per_class_report(_cells(spark, data_dir)).drop("predicted")


def forecast_classification_metrics_job(spark, data_dir):
    cells = _cells(spark, data_dir)
    return fc.classification_metrics(cells, fc.per_class_report(cells))


def orphan_forecasts_job(spark, data_dir):
    return fc.orphan_forecasts(forecasts(spark, data_dir), clean(spark, data_dir), read_table(spark, data_dir, "tool_runs"))


def failure_alert_lead_time_job(spark, data_dir):
    return fc.failure_alert_lead_time(forecasts(spark, data_dir), clean(spark, data_dir), current_runs(spark, data_dir))


# --- profiles -----------------------------------------------------------------


def fleet_data_profile_job(spark, data_dir):
    return pf.fleet_data_profile(shared_clean(spark, data_dir))


def sensor_quality_report_job(spark, data_dir):
    return pf.sensor_quality_report(raw_telemetry(spark, data_dir))


def late_arrival_report_job(spark, data_dir):
    return pf.late_arrival_report(raw_telemetry(spark, data_dir))


def approx_signal_quantiles_job(spark, data_dir):
    return pf.approx_signal_quantiles(clean(spark, data_dir))


def approx_active_units_per_day_job(spark, data_dir):
    return pf.approx_active_units_per_day(clean(spark, data_dir), current_runs(spark, data_dir))


# --- OEE ------------------------------------------------------------------------


def oee_impact_report_job(spark, data_dir):
    """Write one JSON record per scenario with its resolved assumptions; return the KPI table."""
    from wearline.operators.oee import write_oee_report
    from wearline.session import work_dir

    scenarios = read_table(spark, data_dir, "plant_scenarios")
    write_oee_report(scenarios, f"{work_dir(spark, 'oee-report')}/oee")
    return oee_impact_report(scenarios)


def oee_bridge_job(spark, data_dir):
    return oee_bridge(oee_impact_report_job(spark, data_dir))


# --- exported tree ensembles ----------------------------------------------------


def _ensembles(spark, data_dir):
    from wearline.operators.ensemble import load_ensembles

    return load_ensembles(read_table(spark, data_dir, "model_trees"))


def _explained(spark, data_dir):
    """The folder's ensembles; those that cannot be explained are reported with the reason."""
    from wearline.operators.ensemble import unexplained

    ensembles = _ensembles(spark, data_dir)
    if left_out := unexplained(ensembles):
        publish_json(spark, left_out, "unexplained-ensembles")
    return ensembles


def ensemble_predict_job(spark, data_dir):
    from wearline.operators.ensemble import ensemble_predict

    return ensemble_predict(features(spark, data_dir), _ensembles(spark, data_dir))


def _shap_arrays(spark, data_dir, reuse: bool = False):
    from wearline.operators.ensemble import shap_arrays

    from wearline.session import checkpoint_dir

    arrays = shap_arrays(features(spark, data_dir), _explained(spark, data_dir))
    if reuse:
        checkpoint_dir(spark)
        arrays = arrays.checkpoint()
    return arrays


def ensemble_shap_values_job(spark, data_dir):
    from wearline.operators.ensemble import ensemble_shap_values

    return ensemble_shap_values(features(spark, data_dir), _explained(spark, data_dir))


def ensemble_shap_importance_job(spark, data_dir):
    from wearline.operators.ensemble import shap_importance

    return shap_importance(_shap_arrays(spark, data_dir))


def ensemble_top_drivers_job(spark, data_dir):
    from wearline.operators.ensemble import shap_importance, top_drivers

    return top_drivers(shap_importance(_shap_arrays(spark, data_dir)))


def ensemble_shap_summary_job(spark, data_dir):
    from wearline.operators.ensemble import explode_shap, shap_importance, shap_summary

    arrays = _shap_arrays(spark, data_dir, reuse=True)
    return shap_summary(explode_shap(arrays), shap_importance(arrays))


# --- splits, design matrix and trained models ---------------------------------------


def _labelled(spark, data_dir):
    return features(spark, data_dir).filter(F.col("RUL").isNotNull())


def group_holdout_split_job(spark, data_dir):
    from wearline.operators.splits import group_holdout_split

    return group_holdout_split(_labelled(spark, data_dir))


def group_kfold_job(spark, data_dir):
    from wearline.operators.splits import group_holdout_split, group_kfold

    return group_kfold(group_holdout_split(_labelled(spark, data_dir)))


def feature_matrix_job(spark, data_dir):
    """The design matrix; the number of rows left out for a null feature is written beside it."""
    from wearline.operators.splits import feature_matrix, rows_left_out

    feats = features(spark, data_dir)
    publish_json(spark, [{"rows_left_out": rows_left_out(feats)}], "feature-matrix-report")
    return feature_matrix(feats)


def bounded_sample_job(spark, data_dir):
    from wearline.operators.splits import bounded_sample, group_holdout_split

    feats = features(spark, data_dir)
    test = group_holdout_split(feats.filter(F.col("RUL").isNotNull())).filter(F.col("split") == "test")
    return bounded_sample(feats.join(test.select("unit_id"), "unit_id", "left_semi"))


def model_folder(spark, data_dir) -> str:
    """Folder of the models fitted on one input: under the checkpoint folder, named by the input
    files (path, size and time of change) and the search, so new data or a changed search never loads
    stale models."""
    import hashlib

    from wearline.plans import training
    from wearline.session import checkpoint_dir

    meta = F.col("_metadata")
    files = read_table(spark, data_dir, "telemetry").select(
        F.xxhash64(meta["file_path"], meta["file_size"], meta["file_modification_time"]).alias("file")
    ).distinct()
    state = files.agg(F.count(F.lit(1)), F.bit_xor("file")).first()
    digest = hashlib.sha1(repr((data_dir, tuple(state), training.SEARCHES, training.SEED)).encode()).hexdigest()[:16]
    return f"{checkpoint_dir(spark).rstrip('/')}/wearline-models/{digest}"


def trained_models(spark, data_dir):
    """Models of the folder's data: loaded from the model folder, or searched, fitted and kept there."""
    from wearline.plans.training import FleetModels

    return FleetModels(spark, model_folder(spark, data_dir), lambda: features(spark, data_dir))


def random_search_cv_job(spark, data_dir):
    """Every candidate of both searches with its cross-validated score; the best ones are fitted on all training rows."""
    models = trained_models(spark, data_dir).fitted()
    return models.search("rul").unionByName(models.search("state"))


def rul_model_training_job(spark, data_dir):
    """Held-out forecasts of the fitted regressor; its errors and top drivers are written beside them."""
    from wearline.operators.ensemble import top_drivers

    models = trained_models(spark, data_dir)
    publish(spark, fc.regression_metrics(fc.holdout_errors(models.rul_holdout)), "rul-metrics")
    publish(spark, top_drivers(models.importance("rul")), "rul-drivers")
    return models.rul_holdout


def _holdout_cells(models):
    return fc.confusion_matrix(fc.holdout_states(models.state_holdout))


def state_model_training_job(spark, data_dir):
    """Held-out states of the fitted classifier; its reports and top drivers are written beside them."""
    from wearline.operators.ensemble import top_drivers

    models = trained_models(spark, data_dir)
    cells = publish(spark, _holdout_cells(models), "state-confusion")
    report = publish(spark, fc.per_class_report(cells), "state-classes")
    publish(spark, fc.classification_metrics(cells, report), "state-metrics")
    publish(spark, top_drivers(models.importance("state")), "state-drivers")
    return models.state_holdout


def state_model_confusion_matrix_job(spark, data_dir):
    return fc.state_shares(trained_models(spark, data_dir).state_holdout)


def sampled_shap_importance_job(spark, data_dir):
    models = trained_models(spark, data_dir).fitted()
    return models.importance("rul").unionByName(models.importance("state"))


def batch_predict_rul_job(spark, data_dir):
    return publish(spark, trained_models(spark, data_dir).batch_predict(), "fleet-scores")


def champion_challenger_report_job(spark, data_dir):
    """Trained models against every deployed version on the same held-out readings, also written as JSON."""
    models = trained_models(spark, data_dir).fitted()
    return publish(spark, fc.champion_challenger(forecasts(spark, data_dir), models.rul_holdout, models.state_holdout), "challenger-report", "json")


def model_summary_report_job(spark, data_dir):
    from wearline.plans.reports import model_summary_report

    return publish(spark, model_summary_report(spark, trained_models(spark, data_dir).fitted()).coalesce(1), "model-report", "json")


# --- CSV ----------------------------------------------------------------------------

EXPORT_COLUMNS = [
    "unit_id", "cycle", "vibration_rms_ms2", "flank_wear_VB_mm", "RUL", "tool_state", "vibration_snr_dB",
    "temp_roll_mean_15",
]


def export_features_csv(spark, data_dir, target: str) -> DataFrame:
    """Write the feature table as headered CSV at ``target`` and read it back with the declared schema."""
    from wearline.schemas import FEATURE_TABLE_COLUMNS
    from wearline.sources.csv import read_csv, write_csv

    feats = features(spark, data_dir)
    write_csv(feats.select(*FEATURE_TABLE_COLUMNS), target)
    return read_csv(spark, target, schema=feats.select(*FEATURE_TABLE_COLUMNS).schema, multi_line=False).table


def csv_export_features_job(spark, data_dir):
    from wearline.session import work_dir

    return export_features_csv(spark, data_dir, work_dir(spark, "features-csv") + "/features").select(
        *EXPORT_COLUMNS
    )


def _export_sql() -> str:
    from wearline.operators.features import BUILD_FEATURE_TABLE_SQL

    return f"SELECT {', '.join(EXPORT_COLUMNS)} FROM ({BUILD_FEATURE_TABLE_SQL})"


# Reference SQL (DuckDB) of the exported-and-read-back feature columns.
CSV_EXPORT_FEATURES_SQL = _export_sql()


def line_daily_health_job(spark, data_dir):
    from wearline.operators.status import line_daily_health

    return line_daily_health(health_readings(shared_clean(spark, data_dir)), current_runs(spark, data_dir))


# --- reliability, downtime and stored tables --------------------------------------------


def point_in_time_inputs_job(spark, data_dir):
    from wearline.operators.hindsight import point_in_time_inputs

    return point_in_time_inputs(forecasts(spark, data_dir), raw_telemetry(spark, data_dir), clean(spark, data_dir))


def tool_survival_curve_job(spark, data_dir):
    from wearline.operators.reliability import tool_survival_curve

    return tool_survival_curve(last_cycles(spark, data_dir), current_runs(spark, data_dir))


def tool_wear_curve_fit_job(spark, data_dir):
    from wearline.operators.reliability import tool_wear_curve_fit

    return tool_wear_curve_fit(clean(spark, data_dir), current_runs(spark, data_dir), last_cycles(spark, data_dir))


def machine_oee_observed_job(spark, data_dir):
    from wearline.operators.downtime import machine_oee_observed

    scenarios, stops = (read_table(spark, data_dir, name) for name in ("plant_scenarios", "machine_stops"))
    return machine_oee_observed(scenarios, current_runs(spark, data_dir), stops)


def fleet_refresh_job(spark, data_dir):
    """Refresh the tables stored for this data folder; they stay under the checkpoint folder between runs."""
    import hashlib

    from wearline.plans.refresh import TableStore, refresh_fleet
    from wearline.session import checkpoint_dir

    folder = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    store = TableStore(spark, f"{checkpoint_dir(spark).rstrip('/')}/fleet-tables/{folder}")
    return refresh_fleet(store, raw_telemetry(spark, data_dir), read_table(spark, data_dir, "tool_runs"), forecasts(spark, data_dir))


# --- planning of tool changes -------------------------------------------------------------


def tool_change_schedule_job(spark, data_dir):
    from wearline.operators.planning import tool_change_schedule

    return tool_change_schedule(clean(spark, data_dir), forecasts(spark, data_dir), current_runs(spark, data_dir))


def similar_run_forecast_job(spark, data_dir):
    from wearline.operators.similar import similar_run_forecast

    return similar_run_forecast(shared_clean(spark, data_dir), current_runs(spark, data_dir))


def _alerts(spark, data_dir):
    from wearline.operators.planning import first_alerts

    return first_alerts(clean(spark, data_dir), forecasts(spark, data_dir))


def alert_precision_by_threshold_job(spark, data_dir):
    from wearline.operators.planning import alert_precision

    return alert_precision(_alerts(spark, data_dir), current_runs(spark, data_dir))


def maintenance_policy_backtest_job(spark, data_dir):
    from wearline.operators.planning import maintenance_policy_backtest

    return maintenance_policy_backtest(_alerts(spark, data_dir), current_runs(spark, data_dir))


# --- inputs over time, and causes ---------------------------------------------------------


def dated_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with each reading's time, stored for jobs that read it more than once."""
    return publish(spark, _feature_table(spark, data_dir, "reading_ts"), "dated-features")


def taylor_life_calibration_job(spark, data_dir):
    from wearline.operators.calibration import lives_by_setup, taylor_life_calibration

    lives = lives_by_setup(last_cycles(spark, data_dir), current_runs(spark, data_dir))
    return taylor_life_calibration(publish(spark, lives, "lives-by-setup"))


def feature_drift_report_job(spark, data_dir):
    from wearline.operators.drift import feature_drift

    return feature_drift(dated_features(spark, data_dir))


def stop_sensor_shifts_job(spark, data_dir):
    from wearline.operators.stops import stop_sensor_shifts

    return stop_sensor_shifts(read_table(spark, data_dir, "machine_stops"), current_runs(spark, data_dir), shared_clean(spark, data_dir))


def walk_forward_backtest_job(spark, data_dir):
    from wearline.plans.backtest import backtest_rows, walk_forward_backtest

    rows = publish(spark, backtest_rows(dated_features(spark, data_dir), current_runs(spark, data_dir)), "backtest-rows")
    return walk_forward_backtest(rows, lambda nodes, name: publish(spark, nodes, name))
