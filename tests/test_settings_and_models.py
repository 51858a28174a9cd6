"""Results that must not depend on table size, earlier runs or unneeded tables, and the classifiers."""

from __future__ import annotations

import shutil
import uuid

import pytest
from pyspark.sql import functions as F

from roadsight.operators import features
from roadsight.operators.lookup import ordered_rules
from roadsight.functions import recode_patterns
from roadsight.operators.stats import independence, upper_tail
from roadsight.plans import amendments, breakdowns, collision_study, modeling, study, yearly
from roadsight.sources.readers import read_csv
from tests.conftest import sf


def test_a_table_of_1001_rules_works(spark):
    rules = spark.createDataFrame([(i, f"type {i:04d}", f"group {i}") for i in range(1001)], "o int, p string, g string")
    pairs = [(row["p"], row["g"]) for row in ordered_rules(rules, "o", ["p", "g"])]
    texts = spark.createDataFrame([("a Type 1000 car",), ("none",)], "vehicle string")
    assert [row[0] for row in texts.select(recode_patterns("vehicle", pairs)).collect()] == ["group 1000", "other"]


def test_a_year_that_leaves_the_source_leaves_the_table(spark, tmp_path):
    for name in ("factor_groups", "vehicle_rules"):
        shutil.copy(f"{sf('sf0.001')}/{name}.parquet", tmp_path)
    crashes = spark.read.parquet(f"{sf('sf0.001')}/crashes.parquet")
    crashes.write.parquet(f"{tmp_path}/crashes.parquet")
    assert yearly.clean_incidents_all_years(spark, str(tmp_path)).where("year = 2021").count() > 0
    crashes.where("crash_date not like '%2021'").write.mode("overwrite").parquet(f"{tmp_path}/crashes.parquet")
    years = {row["year"] for row in yearly.clean_incidents_all_years(spark, str(tmp_path)).select("year").distinct().collect()}
    assert 2021 not in years and 2022 in years


def test_only_needed_tables_are_opened(spark, tmp_path):
    shutil.copy(f"{sf('sf0.001')}/crashes.parquet", tmp_path)
    assert breakdowns.time_of_day_counts(spark, str(tmp_path)).count() == 4


def test_another_year(spark):
    source = sf("sf0.001")
    counts = breakdowns.severity_counts(spark, source, study.StudyConfig(year=2021))
    every = yearly.clean_incidents_all_years(spark, source).where("year = 2021")
    assert counts.agg(F.sum("count")).first()[0] == every.count() > 0


def test_doubled_quotes_in_csv(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,b\n"he said ""hi"", left",2\n')
    assert [tuple(row) for row in read_csv(spark, str(tmp_path / "one.csv")).collect()] == [('he said "hi", left', "2")]


def test_repeated_training_rows_are_one_row_of_more_weight(spark):
    weighted = modeling.materialized(modeling.weighted_rows(spark, sf("sf0.001")))
    ten = weighted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10))))
    one, many = modeling.grouped_rows(weighted), modeling.grouped_rows(ten)
    assert one.count() == many.count()
    assert many.agg(F.sum("reports")).first()[0] == 10 * weighted.count()


def test_training_groups_are_dealt_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(modeling, "GROUPS_PER_TASK", 20)
    weighted = modeling.weighted_rows(spark, sf("sf0.001"))
    groups = modeling.dealt_groups(weighted)
    sizes = groups.groupBy(F.spark_partition_id()).count().select(F.sum("count"), F.max("count")).first()
    assert sizes[0] == modeling.grouped_rows(weighted).count() > 200 and sizes[1] <= 60


def test_the_tree_leaves_out_slots_that_repeat_others(spark):
    rows = spark.createDataFrame([(c, d, 0.5 + i) for i, (c, d) in enumerate(["aa", "ab", "ac", "ba", "bb", "bc", "ca", "cb"])], "c string, d string, x double")
    spec = features.FeatureSpec((("category", "c"), ("number", "x"), ("category", "d")))
    stages = features.fit_feature_stages(rows, spec)
    expanded = [row[0].toArray() for row in stages.transform(rows).select("expanded_features").collect()]
    columns = [tuple(column) for column in zip(*expanded, strict=True)]
    kept = [slot for slot in features.distinct_slots(stages, spec) if any(columns[slot])]
    assert kept == [slot for slot, column in enumerate(columns) if any(column) and column not in columns[:slot]]
    assert len(kept) < sum(map(any, columns))


def test_logistic_fits_take_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr(modeling, "GROUPS_PER_TASK", 20)
    weighted = modeling.weighted_rows(spark, sf("sf0.001"))
    tasks = []
    fit = modeling.mdl.fit_logistic
    monkeypatch.setattr(modeling.mdl, "fit_logistic", lambda rows, *settings: tasks.append(rows.rdd.getNumPartitions()) or fit(rows, *settings))
    modeling.fitted(modeling.materialized(weighted), weighted, "logistic", f"{modeling.output_dir(spark, 'larger tasks')}/{uuid.uuid4().hex}")
    assert tasks == [1]


def test_independence_with_more_than_ten_thousand_values(spark):
    # Every value occurs once per outcome, so that nothing depends on anything.
    rows = spark.range(24_000).selectExpr("id div 2 as many", "cast(null as string) as nothing", "id % 2 as outcome")
    found = {r["variable"]: tuple(r)[1:] for r in independence(rows, ["many", "nothing"], "outcome").collect()}
    assert found["many"] == (12_000, pytest.approx(0, abs=1e-6), 11_999, pytest.approx(1))
    assert found["nothing"] == (1, 0.0, 0, 1.0)
    assert [tuple(r)[1:] for r in independence(rows.limit(0), ["many"], "outcome").collect()] == [(0, 0.0, 0, 1.0)]


@pytest.mark.parametrize("statistic, dof, chance", [(3.841459, 1, 0.05), (5.991465, 2, 0.05), (18.307038, 10, 0.05), (24.995790, 15, 0.05)])
def test_upper_tail_at_tabulated_values(statistic, dof, chance):
    assert upper_tail(statistic, dof) == pytest.approx(chance, abs=1e-6)


def test_the_study_runs_on_a_raw_export(spark, tmp_path):
    for name in ("factor_groups", "vehicle_rules"):
        shutil.copy(f"{sf('sf0.001')}/{name}.parquet", tmp_path)
    crashes = spark.read.parquet(f"{sf('sf0.001')}/crashes.parquet")
    headers = {c: c.replace("_", " ").upper() for c in crashes.columns}
    options = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    crashes.withColumnsRenamed(headers).write.options(**options).csv(f"{tmp_path}/export")
    metrics = collision_study.run_study(spark, str(tmp_path), f"{tmp_path}/out", export=f"{tmp_path}/export")
    assert {row["model"] for row in metrics.collect()} == {"decision tree", "logistic regression"}
    counts = spark.read.parquet(f"{tmp_path}/out/borough_severity")
    assert sorted(counts.collect()) == sorted(breakdowns.borough_severity(spark, sf("sf0.001")).collect())


def test_current_incidents_are_scored_and_slots_tested(spark):
    source = sf("sf0.001")
    scores = modeling.score_current_incidents(spark, source)
    assert scores.count() == amendments.current_clean_incidents(spark, source).count() > 0
    assert scores.where("prediction <> cast(probability > 0.48 as int)").count() == 0
    slots = modeling.feature_association(spark, source).collect()
    assert [row["slot"] for row in slots] == list(range(len(slots)))
    assert all(0 <= row["p_value"] <= 1 for row in slots)


def test_a_changed_penalty_gives_a_new_model(spark, monkeypatch):
    source = sf("sf0.001")
    first = modeling.trained(spark, source, "logistic")
    again = modeling.trained(spark, source, "logistic")
    monkeypatch.setattr(modeling, "LOGISTIC_REG", 0.01)
    changed = modeling.trained(spark, source, "logistic")
    assert first.path == again.path != changed.path
    weights = [t.model.stages[-1].coefficients.toArray() for t in (first, changed)]
    assert abs(weights[1]).sum() > abs(weights[0]).sum()
    scores = modeling.logistic_scores(first, first.test)
    totals = modeling.evaluation(scores).first()
    assert totals["tp"] + totals["fp"] + totals["fn"] + totals["tn"] == scores.count()
    assert scores.where(F.col("probability") >= 0.6).count() <= scores.where(F.col("probability") >= 0.48).count()
    assert scores.agg(F.min("probability")).first()[0] == pytest.approx(0.5, abs=0.5)


def test_models_of_one_year_are_scored_on_the_whole_next_year(spark):
    source = sf("sf0.001")
    tree, logistic = modeling.next_year_evaluation(spark, source).orderBy("model").collect()
    sizes = [
        breakdowns.severity_counts(spark, source, study.StudyConfig(year=year)).agg(F.sum("count")).first()[0]
        for year in (2021, 2022)
    ]
    for row in (tree, logistic):
        assert [row["train_rows"], row["test_rows"]] == sizes
        assert row["tp"] + row["fp"] + row["fn"] + row["tn"] == row["test_rows"]
    assert tree["tp"] + tree["fn"] == logistic["tp"] + logistic["fn"]
    assert (tree["model"], logistic["model"]) == ("decision tree", "logistic regression")


def test_equal_features_are_scored_once(spark):
    weighted = modeling.weighted_rows(spark, sf("sf0.001"))
    rows = weighted.limit(50).crossJoin(spark.range(10)).withColumn("collision_id", F.col("collision_id") * 10 + F.col("id")).drop("id")
    rows = modeling.materialized(rows)
    scored = []

    class Hours:
        def transform(self, features):
            scored.append(features.count())
            return features.withColumn("prediction", F.col("crash_hour").cast("double"))

    found = modeling.tree_scores(modeling.Trained(Hours(), "", rows, rows), rows)
    expected = rows.select("collision_id", "level_index", F.col("crash_hour").alias("prediction"))
    assert scored[0] <= 50 and found.columns == expected.columns
    assert found.count() == rows.count() == 500 and found.exceptAll(expected).count() == 0


def test_reports_are_cleaned_once_for_their_weights(spark):
    seen = spark.sparkContext.accumulator(0)

    def grade(label):
        seen.add(1)
        return label

    labelled = modeling.weighted_rows(spark, sf("sf0.001")).drop("weight").limit(100)
    once = modeling.weighted_once(labelled.withColumn("level_index", F.udf(grade, "int").asNondeterministic()("level_index")))
    assert once.agg(F.sum("weight")).first()[0] == pytest.approx(100 * once.select("level_index").distinct().count())
    assert seen.value == 100
