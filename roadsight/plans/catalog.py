"""Named jobs of the library, for the command line and for tests.

``JOBS`` maps a job name to its function ``(spark, source) -> DataFrame``;
``ORDERED`` lists jobs whose row order is part of their result.
"""

from __future__ import annotations

from roadsight.plans import amendments, approximate, audits, boroughs, breakdowns, collision_study, influences, loading, modeling, places, yearly
from roadsight.streaming import alert_stream, arrival_stream, clean_stream, current_stream, severity_stream, update_stream

JOBS = {
    "scoped_incidents": breakdowns.scoped_incidents,
    "binned_incidents": breakdowns.binned_incidents,
    "clean_incidents": breakdowns.clean_incidents,
    "raw_factor_counts": breakdowns.raw_factor_counts,
    "raw_vehicle_counts": breakdowns.raw_vehicle_counts,
    "factor_bin_counts": breakdowns.factor_bin_counts,
    "vehicle_bin_counts": breakdowns.vehicle_bin_counts,
    "time_of_day_counts": breakdowns.time_of_day_counts,
    "binned_null_counts": breakdowns.binned_null_counts,
    "severity_counts": breakdowns.severity_counts,
    "borough_severity": breakdowns.borough_severity,
    "time_severity": breakdowns.time_severity,
    "month_severity": breakdowns.month_severity,
    "borough_time_severity": breakdowns.borough_time_severity,
    "factor_severity": breakdowns.factor_severity,
    "vehicle_severity": breakdowns.vehicle_severity,
    "hour_severity": breakdowns.hour_severity,
    "factor_vehicle_severity": breakdowns.factor_vehicle_severity,
    "time_vehicle_severity": breakdowns.time_vehicle_severity,
    "top_severity_groups": breakdowns.top_severity_groups,
    "weekday_severity": breakdowns.weekday_severity,
    "street_hotspots": breakdowns.street_hotspots,
    "road_user_casualties": breakdowns.road_user_casualties,
    "geo_cells": breakdowns.geo_cells,
    "recovered_boroughs": boroughs.recovered_boroughs,
    "vehicle_pair_severity": breakdowns.vehicle_pair_severity,
    "second_factor_severity": breakdowns.second_factor_severity,
    "weekday_hour_severity": breakdowns.weekday_hour_severity,
    "casualties_by_borough_month": breakdowns.casualties_by_borough_month,
    "injury_share_by_borough": breakdowns.injury_share_by_borough,
    "vehicle_injury_rates": breakdowns.vehicle_injury_rates,
    "top_factor_groups_per_borough": breakdowns.top_factor_groups_per_borough,
    "severity_cube": breakdowns.severity_cube,
    "danger_zones": places.danger_zones,
    "secondary_collisions": places.secondary_collisions,
    "raw_profile": audits.raw_profile,
    "street_spellings": audits.street_spellings,
    "profile_scoped": audits.profile_scoped,
    "repeated_reports": audits.repeated_reports,
    "invalid_dates": audits.invalid_dates,
    "invalid_times": audits.invalid_times,
    "unmapped_factors": audits.unmapped_factors,
    "other_vehicle_texts": audits.other_vehicle_texts,
    "borough_spellings": audits.borough_spellings,
    "cleaning_funnel": audits.cleaning_funnel,
    "quarantined_incidents": audits.quarantined_incidents,
    "vehicle_group_map": audits.vehicle_group_map,
    "load_crash_reports": loading.load_crash_reports,
    "weighted_incidents": modeling.weighted_incidents,
    "class_weights": modeling.class_weights,
    "train_test_split": modeling.train_test_split,
    "category_index": modeling.category_index,
    "feature_vectors": modeling.feature_vectors,
    "expanded_features": modeling.expanded_features,
    "feature_association": modeling.feature_association,
    "variable_independence": modeling.variable_independence,
    "tree_evaluation": modeling.tree_evaluation,
    "tree_predictions": modeling.tree_predictions,
    "fit_decision_tree": modeling.fit_decision_tree,
    "logistic_evaluation": modeling.logistic_evaluation,
    "logistic_predictions": modeling.logistic_predictions,
    "logistic_coefficients": modeling.logistic_coefficients,
    "penalty_selection": modeling.penalty_selection,
    "feature_importance": influences.feature_importance,
    "injury_odds": influences.injury_odds,
    "location_history_evaluation": influences.location_history_evaluation,
    "next_year_evaluation": modeling.next_year_evaluation,
    "score_current_incidents": modeling.score_current_incidents,
    "current_crashes": amendments.current_crashes,
    "current_clean_incidents": amendments.current_clean_incidents,
    "current_severity_counts": amendments.current_severity_counts,
    "severity_changes": amendments.severity_changes,
    "severity_as_known": amendments.severity_as_known,
    "update_history": amendments.update_history,
    "update_lateness": amendments.update_lateness,
    "report_versions": amendments.report_versions,
    "clean_incidents_all_years": yearly.clean_incidents_all_years,
    "yearly_borough_severity": yearly.yearly_borough_severity,
    "monthly_severity_trend": yearly.monthly_severity_trend,
    "daily_borough_anomalies": yearly.daily_borough_anomalies,
    "approx_distinct_profile": approximate.approx_distinct_profile,
    "approx_clock_quartiles": approximate.approx_clock_quartiles,
    "approx_top_vehicle_texts": approximate.approx_top_vehicle_texts,
    "approx_borough_severity": approximate.approx_borough_severity,
    "daily_sketches": approximate.daily_sketches,
    "collision_study": collision_study.collision_study,
    "streaming_clean_incidents": clean_stream.streaming_clean_incidents,
    "streaming_severity_counts": severity_stream.streaming_severity_counts,
    "streaming_current_crashes": current_stream.streaming_current_crashes,
    "hourly_arrivals": arrival_stream.hourly_arrivals,
    "street_alerts": alert_stream.street_alerts,
    "daily_update_counts": update_stream.daily_update_counts,
}

ORDERED = {
    "raw_factor_counts",
    "raw_vehicle_counts",
    "factor_bin_counts",
    "vehicle_bin_counts",
    "time_of_day_counts",
    "borough_severity",
    "time_severity",
    "month_severity",
    "borough_time_severity",
    "factor_severity",
    "vehicle_severity",
    "top_severity_groups",
    "other_vehicle_texts",
    "cleaning_funnel",
    "yearly_borough_severity",
    "approx_top_vehicle_texts",
}
