"""Labels, weights, features, chi-square tests and the two injury classifiers of the study.

The weighted clean table is written once per job (to the shared
workspace), so fitting, scoring and the long-form feature tables
never recompute the report de-duplication, and a lost executor does not
send the job back to the raw files. Fitted pipelines (feature stages plus
model) are saved under the workspace, keyed by a signature of their
training rows and settings, and reloaded by later jobs with the same ones.
"""

from __future__ import annotations

import math
import zlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.operators import features as feat
from roadsight.operators.evaluation import binary_metrics, confusion_matrix, roc_area
from roadsight.operators import models as mdl
from roadsight.operators.sampling import assign_parts, attach_weights
from roadsight.operators.sampling import class_weights as inverse_frequency_weights
from roadsight.operators.stats import chi_square, independence
from roadsight.plans import study
from roadsight.sources.sinks import materialized, output_dir, write_and_read

# The study's feature layout: borough indicators, fractional hour, clock hour,
# then month, factor group and vehicle group indicators; degree-3 expansion.
SPEC = feat.FeatureSpec(
    items=(
        ("category", "borough"),
        ("number", "time_continuous"),
        ("number", "crash_hour"),
        ("category", "month"),
        ("category", "contributing_factor_binned"),
        ("category", "vehicle_type"),
    ),
    degree=3,
)
CATEGORICAL = SPEC.categorical
SPLIT_FRACTION = 0.8
SPLIT_SEED = 42
TREE_DEPTH = 5
TREE_BINS = 32
LOGISTIC_REG = 1.0
LOGISTIC_ITERATIONS = 150
LOGISTIC_TOLERANCE = 1e-6
LOGISTIC_THRESHOLD = 0.48
# An expanded row takes about 1.5 KB as a vector and ten times that when the tree has binned it.
GROUPS_PER_TASK = 10_000
# The logistic fit keeps only vectors, of 1 to 2 KB. Each of its many steps starts every task anew and
# sums a full set of coefficients from each, so it takes fewer and larger ones.
LOGISTIC_GROUPS_PER_TASK = 50_000
METRIC_COLUMNS = ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1"]


def weighted_rows(spark: SparkSession, source: str, reports: DataFrame | None = None) -> DataFrame:
    """The weighted clean table of ``source`` (or of ``reports``), lazily."""
    return study.weighted(study.clean(study.load_inputs(spark, source, reports)))


def weighted_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Clean rows with the binary injury label and the inverse-frequency class weight."""
    return weighted_rows(spark, source)


def class_weights(spark: SparkSession, source: str) -> DataFrame:
    """Rows and weight N / n of each injury class among the clean rows."""
    rows = study.labelled(study.clean(study.load_inputs(spark, source)))
    return inverse_frequency_weights(rows, "level_index").select("level_index", "class_count", "weight").orderBy(
        "level_index"
    )


def split_parts(weighted: DataFrame) -> DataFrame:
    """Weighted rows with ``part``: a seeded 80/20 draw by collision_id hash."""
    return assign_parts(weighted, "collision_id", SPLIT_FRACTION, SPLIT_SEED)


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Which part, ``train`` or ``test``, each weighted clean row falls in."""
    return split_parts(weighted_rows(spark, source)).select("collision_id", "part")


def category_index(spark: SparkSession, source: str) -> DataFrame:
    """Frequency-ordered codes of the four categorical features over all weighted rows."""
    return feat.category_codes(weighted_rows(spark, source), CATEGORICAL).orderBy("column_name", "code")


def _entries(spark: SparkSession, source: str) -> DataFrame:
    weighted = materialized(weighted_rows(spark, source))
    codes = materialized(feat.category_codes(weighted, CATEGORICAL))
    return feat.feature_entries(weighted, "collision_id", SPEC, codes)


def feature_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Each weighted row's unexpanded feature vector as its non-zero slots."""
    return feat.entries_long(_entries(spark, source), "collision_id")


def expanded_features(spark: SparkSession, source: str) -> DataFrame:
    """Each weighted row's degree-3 expansion as its non-zero slots."""
    return feat.expanded_entries(_entries(spark, source), "collision_id", SPEC.degree)


def feature_association(spark: SparkSession, source: str) -> DataFrame:
    """Chi-square test of every unexpanded feature slot against the injury label, on all rows."""
    weighted = materialized(weighted_rows(spark, source))
    spec = feat.FeatureSpec(SPEC.items, degree=1)
    stages = feat.fit_feature_stages(weighted, spec)
    return chi_square(stages.transform(weighted), "features", "level_index")


def variable_independence(spark: SparkSession, source: str) -> DataFrame:
    """Chi-square test of each categorical study variable against the three severity grades."""
    variables = ["borough", "time_of_day", "month", "contributing_factor_binned", "vehicle_type"]
    clean = study.clean_values(study.load_inputs(spark, source), [*variables, "severity_level"])
    return independence(clean, variables, "severity_level")


# ----------------------------------------------------------------- classifiers


@dataclass
class Trained:
    """A fitted pipeline (feature stages + classifier), where it is saved, and the split it came from."""

    model: PipelineModel
    path: str
    train: DataFrame
    test: DataFrame
    spec: feat.FeatureSpec = SPEC


def _signature(rows: DataFrame, penalty: float, spec: feat.FeatureSpec) -> str:
    """A short fingerprint of training rows and of all settings of the features and models."""
    settings = (spec, TREE_DEPTH, TREE_BINS, SPLIT_SEED, penalty, LOGISTIC_ITERATIONS, LOGISTIC_TOLERANCE, LOGISTIC_THRESHOLD)
    cols = ["collision_id", "level_index", "weight"] + spec.categorical + spec.numeric
    hashed = F.xxhash64(*cols).cast("decimal(38,0)")
    row = rows.agg(F.count(F.lit(1)).alias("n"), F.sum(hashed).alias("h")).collect()[0]
    return f"{row['n']}-{int(row['h'] or 0) & 0xFFFFFFFFFFFF:012x}-{zlib.crc32(repr(settings).encode()):08x}"


def trained(spark: SparkSession, source: str, kind: str, reports: DataFrame | None = None) -> Trained:
    """The fitted ``tree`` or ``logistic`` pipeline of ``source``, fitted on training rows only.

    A pipeline saved earlier for the same training rows is loaded instead
    of refitted.
    """
    clean = study.clean(study.load_inputs(spark, source, reports))
    return trained_on(weighted_once(study.labelled(clean)), kind, output_dir(spark, source, "models"))


def weighted_once(labelled: DataFrame) -> DataFrame:
    """The columns that the models need of labelled clean rows, with class weights.

    The rows are written before their classes are counted, so the reports are cleaned once.
    """
    rows = materialized(labelled.select("collision_id", "level_index", *SPEC.categorical, *SPEC.numeric))
    weights = materialized(inverse_frequency_weights(rows, "level_index"))
    return attach_weights(rows, weights, "level_index", max_classes=2)


def grouped_rows(rows: DataFrame, spec: feat.FeatureSpec = SPEC) -> DataFrame:
    """Rows with equal label and features as one, with their number ``reports`` and summed ``weight``.

    Both classifiers learn the same from it, but the rows they hold are bounded by the
    combinations of features that occur.
    """
    keys = ["level_index", *spec.categorical, *spec.numeric]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("reports"), F.sum("weight").alias("weight"))


def _dealt(groups: DataFrame, *keys: str, per_task: int | None = None) -> DataFrame:
    """Groups written once and dealt over tasks by their number.

    Written groups take a few bytes each, their expanded features hundreds of times as much, so files
    that fit one task would overload it.
    """
    groups = materialized(groups)
    n = groups.count()
    spread = min(groups.sparkSession.sparkContext.defaultParallelism, n // 1000)
    return groups.repartition(max(1, spread, math.ceil(n / (per_task or GROUPS_PER_TASK))), *keys)


def dealt_groups(rows: DataFrame, spec: feat.FeatureSpec = SPEC, per_task: int | None = None) -> DataFrame:
    """`grouped_rows`, dealt over tasks by their number. Sorted, so that a rerun draws the same split candidates."""
    keys = ["level_index", *spec.categorical, *spec.numeric]
    return _dealt(grouped_rows(rows, spec), *keys, per_task=per_task).sortWithinPartitions(*keys)


def _fit_logistic(encoded: DataFrame, penalty: float) -> LogisticRegressionModel:
    """The study's logistic model on grouped, encoded rows."""
    return mdl.fit_logistic(
        encoded,
        "expanded_features",
        "level_index",
        "weight",
        penalty,
        LOGISTIC_ITERATIONS,
        LOGISTIC_TOLERANCE,
        LOGISTIC_THRESHOLD,
    )


def trained_on(weighted: DataFrame, kind: str, model_root: str) -> Trained:
    """Fit (or reload) the ``kind`` pipeline on the training part of a materialised weighted table."""
    parts = split_parts(weighted)
    return fitted(parts.where(F.col("part") == "train"), parts.where(F.col("part") == "test"), kind, model_root)


def fitted(
    train: DataFrame, test: DataFrame, kind: str, model_root: str, penalty: float | None = None, spec: feat.FeatureSpec = SPEC
) -> Trained:
    """Fit (or reload) the ``kind`` pipeline on materialised training rows; test rows are only passed on.

    ``penalty`` is the logistic model's L2 penalty, by default ``LOGISTIC_REG``.
    """
    penalty = LOGISTIC_REG if penalty is None else penalty
    path = f"{model_root}/{kind}-{_signature(train, penalty, spec)}"
    try:
        return Trained(PipelineModel.load(path), path, train, test, spec)
    except (Py4JJavaError, AnalysisException) as missing:  # not saved yet, or an incomplete earlier save
        if "does not exist" not in str(missing):
            raise
    stages = feat.fit_feature_stages(train, spec)
    per_task = LOGISTIC_GROUPS_PER_TASK if kind == "logistic" else None
    encoded = stages.transform(dealt_groups(train, spec, per_task))
    extra = []
    if kind == "tree":
        # Slots that are zero on every training row offer no split candidate, and of equal slots the first
        # one wins. The tree is fitted without the others; its splits and predictions are the same.
        distinct = set(feat.distinct_slots(stages, spec))
        slots = [slot for slot in mdl.nonzero_slots(encoded, "expanded_features") if slot in distinct]
        used = VectorSlicer(inputCol="expanded_features", outputCol="tree_features", indices=slots)
        extra = [used]
        model = mdl.fit_decision_tree(
            used.transform(encoded), "tree_features", "level_index", TREE_DEPTH, TREE_BINS, SPLIT_SEED, weight="reports"
        )
    elif kind == "logistic":
        model = _fit_logistic(encoded, penalty)
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    pipeline = PipelineModel(stages=list(stages.stages) + extra + [model])
    pipeline.write().overwrite().save(path)
    return Trained(pipeline, path, train, test, spec)


def _scores(t: Trained, rows: DataFrame, keep: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """Each row's id, the columns to keep and the model's values.

    Every combination of features is expanded and scored once. Categories and minutes of the day
    bound their number, so that most of many reports only look their scores up.
    """
    keys = [*t.spec.categorical, *t.spec.numeric]
    combinations = t.model.transform(_dealt(rows.select(*keys).distinct())).select(*keys, *[value.alias(name) for name, value in values.items()])
    return rows.select("collision_id", *keep, *keys).join(combinations, keys, "left").select("collision_id", *keep, *values)


def tree_scores(t: Trained, rows: DataFrame) -> DataFrame:
    return _scores(t, rows, ("level_index",), {"prediction": F.col("prediction").cast("int")})


def logistic_scores(t: Trained, rows: DataFrame, keep: tuple[str, ...] = ("level_index",)) -> DataFrame:
    p = mdl.positive_probability("probability")
    return _scores(t, rows, keep, {"probability": p, "prediction": mdl.above(p, LOGISTIC_THRESHOLD)})


def evaluation(scored: DataFrame) -> DataFrame:
    return binary_metrics(confusion_matrix(scored, "level_index", "prediction")).select(*METRIC_COLUMNS)


def tree_predictions(spark: SparkSession, source: str) -> DataFrame:
    """The tree's prediction for every test row, written as the tree predictions table."""
    t = trained(spark, source, "tree")
    return write_and_read(tree_scores(t, t.test), output_dir(spark, source, "tree_predictions"))


def tree_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Held-out confusion counts and metrics of the depth-5 tree."""
    t = trained(spark, source, "tree")
    return evaluation(tree_scores(t, t.test))


def fit_decision_tree(spark: SparkSession, source: str) -> DataFrame:
    """The fitted tree's nodes (splits and leaves) as a table, read from the saved pipeline."""
    t = trained(spark, source, "tree")
    stages = t.model.stages
    digits = len(str(len(stages)))
    tree_dir = f"{t.path}/stages/{len(stages) - 1:0{digits}d}_{stages[-1].uid}/data"
    nodes = spark.read.parquet(tree_dir)
    used = F.array(*[F.lit(int(i)) for i in stages[-2].getIndices()])
    return nodes.select(
        F.col("id").alias("node_id"),
        (F.col("leftChild") < 0).alias("is_leaf"),
        F.when(F.col("leftChild") >= 0, F.element_at(used, F.col("split.featureIndex") + 1)).cast("bigint").alias("slot"),
        F.when(F.col("leftChild") >= 0, F.col("split.leftCategoriesOrThreshold")[0]).alias("threshold"),
        F.when(F.col("leftChild") >= 0, F.col("leftChild")).alias("left_child"),
        F.when(F.col("leftChild") >= 0, F.col("rightChild")).alias("right_child"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("impurity"),
        F.col("gain"),
        F.aggregate("impurityStats", F.lit(0.0), lambda total, n: total + n).cast("bigint").alias("training_rows"),
    ).orderBy("node_id")


def logistic_predictions(spark: SparkSession, source: str) -> DataFrame:
    """The weighted logistic model's probability and prediction for every test row, written as a table."""
    t = trained(spark, source, "logistic")
    return write_and_read(logistic_scores(t, t.test), output_dir(spark, source, "logistic_predictions"))


def logistic_evaluation(spark: SparkSession, source: str) -> DataFrame:
    """Held-out confusion counts and metrics of the weighted logistic model."""
    t = trained(spark, source, "logistic")
    return evaluation(logistic_scores(t, t.test))


def next_year_evaluation(spark: SparkSession, source: str, train_year: int = 2021, test_year: int = 2022) -> DataFrame:
    """Whether the injury models hold up over time: both fitted on one year's clean reports, scored on another's."""
    inputs = study.load_inputs(spark, source)
    train, test = (study.clean(inputs, study.StudyConfig(year=year)) for year in (train_year, test_year))
    train, test = weighted_once(study.labelled(train)), materialized(study.labelled(test))
    sizes = {"train_rows": F.lit(train.count()), "test_rows": F.lit(test.count())}
    results = []
    for kind, name, scores in (("tree", "decision tree", tree_scores), ("logistic", "logistic regression", logistic_scores)):
        t = fitted(train, test, kind, output_dir(spark, source, "models", str(train_year)))
        results.append(evaluation(scores(t, t.test)).withColumns({"model": F.lit(name), **sizes}))
    return results[0].union(results[1]).select("model", *sizes, *METRIC_COLUMNS)


PENALTIES = (0.01, 0.1, 1.0, 10.0)


def injury_area(model: PipelineModel, grouped: DataFrame) -> float | None:
    """The area under the ROC curve of a model's probability of injury over `grouped_rows`."""
    scored = model.transform(grouped).withColumn("score", mdl.positive_probability("probability"))
    return roc_area(scored, "level_index", "score", weight="reports")


def penalty_selection(spark: SparkSession, source: str, penalties: tuple[float, ...] = PENALTIES, folds: int = 3) -> DataFrame:
    """Choose the logistic model's penalty by cross-validation on the training rows, then test the choice once.

    One row per penalty with its mean area under the ROC curve over the folds, of equal ones the larger
    penalty is chosen. The features are coded anew for each fold. The chosen model, fitted on all
    training rows, is saved in the workspace like those of the other jobs.
    """
    parts = split_parts(materialized(weighted_rows(spark, source)))
    train, test = (parts.where(F.col("part") == part).drop("part") for part in ("train", "test"))
    fold = F.pmod(F.xxhash64("collision_id", F.lit(SPLIT_SEED + 1)), F.lit(folds))
    areas: dict[float, list[float]] = {penalty: [] for penalty in penalties}
    for held_out in range(folds):
        learned, scored = train.where(fold != held_out), train.where(fold == held_out)
        stages = feat.fit_feature_stages(learned, SPEC)
        encoded = stages.transform(dealt_groups(learned, per_task=LOGISTIC_GROUPS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
        grouped = dealt_groups(scored)

        def area(penalty: float, stages=stages, encoded=encoded, grouped=grouped) -> float | None:
            return injury_area(PipelineModel([*stages.stages, _fit_logistic(encoded, penalty)]), grouped)

        # a fit is a long row of small jobs, so those of different penalties run side by side
        with ThreadPoolExecutor(len(penalties)) as pool:
            for penalty, found in zip(penalties, pool.map(area, penalties), strict=True):
                areas[penalty] += [] if found is None else [found]
        encoded.unpersist()
    means = {penalty: sum(found) / len(found) if found else None for penalty, found in areas.items()}
    chosen = max(penalties, key=lambda penalty: (means[penalty] or 0.0, penalty))
    best = fitted(train, test, "logistic", output_dir(spark, source, "models"), chosen)
    rows = [(penalty, means[penalty], penalty == chosen, injury_area(best.model, dealt_groups(test)) if penalty == chosen else None) for penalty in penalties]
    return spark.createDataFrame(rows, "penalty double, mean_auc double, chosen boolean, test_auc double")


def logistic_coefficients(spark: SparkSession, source: str) -> DataFrame:
    """Coefficient of every expanded slot (slot 0 upward) and the intercept (slot -1)."""
    t = trained(spark, source, "logistic")
    lr = t.model.stages[-1]
    values = [(-1, float(lr.intercept))] + [(i, float(v)) for i, v in enumerate(lr.coefficients.toArray())]
    return spark.createDataFrame(values, "slot bigint, coefficient double")


def score_current_incidents(spark: SparkSession, source: str) -> DataFrame:
    """Score every clean row of the amended current reports with the saved logistic pipeline."""
    from roadsight.plans import amendments

    t = trained(spark, source, "logistic")
    model = PipelineModel.load(t.path)
    current = study.clean(amendments.current_inputs(spark, source))
    current = materialized(current.select("collision_id", "severity_level", *SPEC.categorical, *SPEC.numeric))
    scored = logistic_scores(Trained(model, t.path, t.train, t.test), current, keep=("severity_level",))
    return write_and_read(scored, output_dir(spark, source, "current_incident_scores"))
