"""Catalogue of the named jobs, for the command line and for tests.

Every job takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorlens.plans import dashboard, evaluation, history, incremental, model, monitoring, readings, reviews, workbooks

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Landed lines to clean readings.
    "dedupe_deliveries": readings.dedupe_deliveries,
    "select_whitelisted_columns": readings.select_whitelisted_columns,
    "drop_empty_lines": readings.drop_empty_lines,
    "build_timestamps": readings.build_timestamps,
    "sentinel_to_null": readings.sentinel_to_null,
    "add_calendar_fields": readings.add_calendar_fields,
    "drop_missing_values": readings.drop_missing_values,
    "compact_types": readings.compact_types,
    "clean_readings": readings.clean_readings,
    "ingest_raw_readings": readings.ingest_raw_readings,
    "quarantine_bad_lines": readings.quarantine_bad_lines,
    "incremental_ingest_restart": incremental.incremental_ingest_restart,
    "preprocessor_updates": incremental.preprocessor_updates,
    # Data quality and the station catalogue.
    "station_catalog_clean": readings.station_catalog_clean,
    "dataset_profile": readings.dataset_profile,
    "missing_value_profile": readings.missing_value_profile,
    "orphan_station_readings": readings.orphan_station_readings,
    "delivery_quality_report": readings.delivery_quality_report,
    "late_arrival_report": readings.late_arrival_report,
    "daily_station_means": readings.daily_station_means,
    "correlation_matrix": readings.correlation_matrix,
    "logger_csv_ingest": readings.ingest_logger_files,
    "approx_station_ranges": readings.approx_station_ranges,
    "colocated_unit_drift": readings.colocated_unit_drift,
    # The model.
    "fit_medians": model.fit_medians,
    "impute_medians": model.impute_medians,
    "fit_scaler": model.fit_scaler,
    "standardize_features": model.standardize_features,
    "fit_isolation_forest": model.fit_isolation_forest,
    "isolation_scores": model.isolation_scores,
    "fit_threshold": model.fit_threshold,
    "approx_fit_threshold": model.approx_fit_threshold,
    "contamination_sweep": model.contamination_sweep,
    "monthly_threshold_review": model.monthly_threshold_review,
    "label_anomalies": model.label_anomalies,
    "fit_pca": model.fit_pca,
    "project_pca": model.project_pca,
    "pca_explained_variance": model.pca_explained_variance,
    "describe_model": model.describe_model,
    "save_and_reload_model": model.save_and_reload_model,
    "fit_detector": model.fit_detector,
    "fit_station_detectors": model.fit_station_detectors,
    "station_detector_scores": model.station_detector_scores,
    "train_store_score": model.train_store_score,
    "score_readings": model.score_readings,
    "upsert_scored_readings": incremental.upsert_scored_readings,
    # Separation metrics.
    "seeded_sample": evaluation.seeded_sample,
    "silhouette_score": evaluation.silhouette_score,
    "davies_bouldin_index": evaluation.davies_bouldin_index,
    "model_evaluation": evaluation.model_evaluation,
    # Manual reviews.
    "current_reviews": reviews.current_reviews,
    "review_agreement": reviews.review_agreement,
    "unreviewed_anomalies": reviews.unreviewed_anomalies,
    "calibrate_threshold": reviews.calibrate_threshold,
    # Dashboard filters and reports.
    "filter_period": dashboard.filter_period,
    "filter_labels": dashboard.filter_labels,
    "filter_months": dashboard.filter_months,
    "filter_hours": dashboard.filter_hours,
    "filter_min_score": dashboard.filter_min_score,
    "filter_readings": dashboard.filter_readings,
    "anomalies_only": dashboard.anomalies_only,
    "filter_domains": dashboard.filter_domains,
    "period_summary": dashboard.period_summary,
    "anomaly_summary": dashboard.anomaly_summary,
    "class_distribution": dashboard.class_distribution,
    "sensor_histograms": dashboard.sensor_histograms,
    "score_histogram": dashboard.score_histogram,
    "box_stats": dashboard.box_stats,
    "box_outliers": dashboard.box_outliers,
    "describe_sensors": dashboard.describe_sensors,
    "approx_describe_sensors": dashboard.approx_describe_sensors,
    "approx_score_quantiles": dashboard.approx_score_quantiles,
    "anomalies_by_month": dashboard.anomalies_by_month,
    "anomalies_by_hour": dashboard.anomalies_by_hour,
    "hourly_sensor_profile": dashboard.hourly_sensor_profile,
    "anomalies_by_station": dashboard.anomalies_by_station,
    "anomalies_by_city": dashboard.anomalies_by_city,
    "corroborated_anomalies": dashboard.corroborated_anomalies,
    "anomalies_by_station_month": dashboard.anomalies_by_station_month,
    "anomaly_episodes": dashboard.anomaly_episodes,
    "sensor_time_series": dashboard.sensor_time_series,
    "pca_points": dashboard.pca_points,
    "anomaly_table": dashboard.anomaly_table,
    "top_anomalies": dashboard.top_anomalies,
    "export_anomaly_csv": dashboard.export_anomaly_csv,
    "refresh_report_tables": dashboard.refresh_report_tables,
    "filtered_reports": dashboard.filtered_reports,
    # Watching the network over time.
    "anomaly_causes": monitoring.anomaly_causes,
    "trailing_thresholds": monitoring.trailing_thresholds,
    "drift_onsets": monitoring.drift_onsets,
    "calibrate_metal_oxide": monitoring.calibrate_metal_oxide,
    "fill_sensor_gaps": monitoring.fill_sensor_gaps,
    "unit_normal_ranges": monitoring.unit_normal_ranges,
    "detect_with_hydrocarbons": monitoring.detect_with_hydrocarbons,
    # Uploaded workbooks.
    "ingest_workbooks": workbooks.ingest_workbooks,
    "score_workbook_readings": workbooks.score_workbook_readings,
    # All sources together.
    "network_history": history.network_history,
}
