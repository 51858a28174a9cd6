"""The whole collision study as one job: raw reports to clean table, profiles,
breakdowns, chi-square tests and held-out scores of both injury classifiers.

The raw reports are read once (declared schema), the scoped reports are
checkpointed, and every later table derives from that; each result table
is written under one output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators import features as feat
from roadsight.operators.cleaning import exclude_value
from roadsight.operators.profiling import column_profile, contingency, count_order, null_counts
from roadsight.operators.stats import chi_square
from roadsight.plans import modeling, study
from roadsight.sources.readers import read_report_export
from roadsight.sources.sinks import output_dir, write_and_read, write_table

# Breakdowns of the clean table: output name -> grouping keys (and whether 'other' borough is left out).
CLEAN_BREAKDOWNS = {
    "severity_counts": (["severity_level"], False),
    "borough_severity": (["borough", "severity_level"], True),
    "time_severity": (["time_of_day", "severity_level"], False),
    "month_severity": (["month", "severity_level"], False),
    "borough_time_severity": (["borough", "time_of_day", "severity_level"], True),
    "factor_severity": (["contributing_factor_binned", "severity_level"], False),
    "vehicle_severity": (["vehicle_type", "severity_level"], False),
}
BINNED_COUNTS = {
    "factor_bin_counts": ["contributing_factor_binned"],
    "vehicle_bin_counts": ["vehicle_type"],
    "time_of_day_counts": ["time_of_day"],
}
SCOPED_COUNTS = {"raw_factor_counts": ["factor"], "raw_vehicle_counts": ["vehicle"]}


def run_study(
    spark: SparkSession,
    source: str,
    out: str,
    config: study.StudyConfig = study.DEFAULT,
    export: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Run the study over the tables in ``source`` and write every result table under ``out``.

    ``export`` is the path of a raw CSV export, whose reports then replace the
    ``crashes`` table; ``source`` needs to hold only the two rule tables. Set
    ``multi_line`` if its quoted texts may hold line breaks.
    Returns the metrics table: one row per model with confusion counts,
    accuracy, precision, recall and F1 on the shared held-out rows.
    """
    inputs = study.load_inputs(spark, source, read_report_export(spark, export, multi_line) if export else None)
    scoped = modeling.materialized(study.scoped(inputs, config))
    write_table(column_profile(scoped, study.SCOPED_COLUMNS[1:]), f"{out}/profile_scoped")
    for name, keys in SCOPED_COUNTS.items():
        write_table(contingency(scoped, keys).orderBy(*count_order(keys)), f"{out}/{name}")

    binned = study.with_bins(scoped, inputs, config).select(*study.BINNED_COLUMNS)
    clean = write_and_read(study.completed(binned, config).select(*study.CLEAN_COLUMNS), f"{out}/clean_incidents")
    binned = modeling.materialized(binned)
    write_table(null_counts(binned, study.COMPLETE_COLUMNS), f"{out}/binned_null_counts")
    for name, keys in BINNED_COUNTS.items():
        write_table(contingency(binned, keys).orderBy(*count_order(keys)), f"{out}/{name}")
    for name, (keys, drop_other) in CLEAN_BREAKDOWNS.items():
        rows = exclude_value(clean, "borough", config.excluded_borough) if drop_other else clean
        write_table(contingency(rows, keys).orderBy(*count_order(keys)), f"{out}/{name}")

    weighted = modeling.materialized(study.weighted(clean, config))
    unexpanded = feat.FeatureSpec(modeling.SPEC.items, degree=1)
    encoded = feat.fit_feature_stages(weighted, unexpanded).transform(weighted)
    write_table(chi_square(encoded, "features", "level_index"), f"{out}/feature_association")

    frames = []
    for kind, label in (("tree", "decision tree"), ("logistic", "logistic regression")):
        t = modeling.trained_on(weighted, kind, f"{out}/models")
        scores = modeling.tree_scores(t, t.test) if kind == "tree" else modeling.logistic_scores(t, t.test)
        frames.append(modeling.evaluation(scores).select(F.lit(label).alias("model"), *modeling.METRIC_COLUMNS))
    metrics = frames[0].unionByName(frames[1])
    return write_and_read(metrics, f"{out}/model_metrics")


def collision_study(spark: SparkSession, source: str) -> DataFrame:
    """Run the whole study over ``source``, writing its tables under the workspace; return the metrics."""
    return run_study(spark, source, output_dir(spark, source, "collision_study"))
