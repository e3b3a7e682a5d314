"""Learner-table jobs: profiling and cleaning, completion models, evaluation and risk.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame.
:func:`run_clean_learner_table` and :func:`run_completion_models` are the whole
jobs that also write their profiles, tables and models.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.operators import evaluation as ev
from learnlens.operators import models as md
from learnlens.operators import profiling as pf
from learnlens.session import new_run_dir, path_exists
from learnlens.sources import files
from learnlens.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "learner_records")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.clean_learners(_raw(spark, data_dir))


def clean_learner_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def run_clean_learner_table(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Profile the raw table, clean it and overwrite the clean CSV; returns row counts."""
    out = out_dir.rstrip("/")
    raw = _raw(spark, data_dir)
    for name, profile in [("table_shape", pf.table_shape(raw)),
                          ("describe_columns", pf.describe_columns(raw)),
                          ("null_counts", pf.null_counts(raw)),
                          ("duplicate_count", pf.duplicate_count(raw))]:
        profile.write.mode("overwrite").parquet(f"{out}/profile/{name}")
    files.write_csv(pf.clean_learners(raw), f"{out}/clean_learners")
    clean = files.read_csv(spark, f"{out}/clean_learners", raw.schema)
    return (raw.agg(F.lit("before").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
            .unionByName(clean.agg(F.lit("after").alias("stage"),
                                   F.count(F.lit(1)).alias("n_rows"))))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.table_shape(_raw(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.describe_columns(_raw(spark, data_dir))


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_describe_columns(_raw(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.null_counts(_raw(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.duplicate_count(_raw(spark, data_dir))


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.drop_duplicates(_raw(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.drop_nulls(_raw(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.select_features(_clean(spark, data_dir))


def validate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.validate_table(_raw(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.class_balance(_clean(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.head_rows(_raw(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.correlation_matrix(_clean(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.target_correlations(_raw(spark, data_dir))


def feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.feature_histogram(_clean(spark, data_dir))


def feature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.feature_density(_clean(spark, data_dir))


# ------------------------------------------------------------------ models


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return md.stratified_split(_clean(spark, data_dir))


def _split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    return md.with_split(clean, md.stratified_split(clean)).persist()


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _split_rows(spark, data_dir)
    return md.standardize(rows, md.scaling_stats(rows))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _split_rows(spark, data_dir)
    scaled = md.standardize(rows, md.scaling_stats(rows), keep=(pf.LABEL,))
    model = md.fit_logistic_regression(md.assemble(scaled.where(F.col("split") == "train")))
    return md.logistic_terms(model, spark)


def _raw_model(spark: SparkSession, data_dir: str, kind: str):
    rows = _split_rows(spark, data_dir)
    assembled = md.assemble(rows)
    train = assembled.where(F.col("split") == "train")
    model = md.fit_decision_tree(train) if kind == "tree" else md.fit_random_forest(train)
    return model, assembled


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _raw_model(spark, data_dir, "tree")
    test = rows.where(F.col("split") == "test")
    return md.predictions(model, test, [pf.ID, pf.LABEL]).select(
        pf.ID, pf.LABEL, "prediction", "probability")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _raw_model(spark, data_dir, "forest")
    test = rows.where(F.col("split") == "test")
    return md.predictions(model, test, [pf.ID, pf.LABEL]).select(
        pf.ID, pf.LABEL, "prediction", "probability")


def score_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _raw_model(spark, data_dir, "forest")
    return md.predictions(model, rows, [pf.ID, "split"]).select(
        pf.ID, "split", "prediction", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _raw_model(spark, data_dir, "forest")
    return md.feature_importance(model, spark)


def flag_at_risk_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = _raw_model(spark, data_dir, "forest")
    test = rows.where(F.col("split") == "test")
    scored = md.predictions(model, test, [pf.ID, F.col(pf.LABEL).alias("actual")])
    return ev.at_risk(scored)


def _evaluate(name: str, preds: DataFrame) -> DataFrame:
    cells = preds.select(F.lit(name).alias("model"), F.col(pf.LABEL).alias("actual"),
                         F.col("prediction").alias("predicted"))
    return cells


def train_completion_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_completion_models(spark, data_dir, out_dir=None)


def run_completion_models(spark: SparkSession, data_dir: str, out_dir: str | None) -> DataFrame:
    """Whole completion-prediction job.

    Profiles and cleans the raw table, persists the split, fits scaling on the
    training rows, trains logistic regression, a decision tree and a random
    forest, and evaluates all three on the held-out rows. With ``out_dir`` it
    also writes the profile, clean table, split, models, metrics, forest
    importances and the at-risk list.
    """
    raw = _raw(spark, data_dir)
    clean = pf.clean_learners(raw)
    split = md.stratified_split(clean)
    rows = md.with_split(clean, split).persist()
    stats = md.scaling_stats(rows)
    scaled = md.standardize(rows, stats, keep=(pf.LABEL,))
    scaled_vec = md.assemble(scaled)
    raw_vec = md.assemble(rows)
    is_train, is_test = F.col("split") == "train", F.col("split") == "test"
    lr = md.fit_logistic_regression(scaled_vec.where(is_train))
    tree = md.fit_decision_tree(raw_vec.where(is_train))
    forest = md.fit_random_forest(raw_vec.where(is_train))
    keep = [pf.ID, pf.LABEL]
    preds = (_evaluate("Logistic Regression", md.predictions(lr, scaled_vec.where(is_test), keep))
             .unionByName(_evaluate("Decision Tree",
                                    md.predictions(tree, raw_vec.where(is_test), keep)))
             .unionByName(_evaluate("Random Forest",
                                    md.predictions(forest, raw_vec.where(is_test), keep))))
    sizes = rows.agg(F.count_if(is_train).alias("n_train"),
                     F.count_if(is_test).alias("n_test")).first()
    metrics = ev.compare_models(preds).select(
        "*", F.lit(sizes["n_train"]).cast("long").alias("n_train"),
        F.lit(sizes["n_test"]).cast("long").alias("n_test"))
    if out_dir is not None:
        out = out_dir.rstrip("/")
        run_clean_learner_table(spark, data_dir, out)
        split.write.mode("overwrite").parquet(f"{out}/split")
        for name, model in [("logistic_regression", lr), ("decision_tree", tree),
                            ("random_forest", forest)]:
            model.write().overwrite().save(f"{out}/models/{name}")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics")
        md.feature_importance(forest, spark).write.mode("overwrite").parquet(
            f"{out}/feature_importance")
        at_risk = ev.at_risk(md.predictions(forest, raw_vec.where(is_test),
                                            [pf.ID, F.col(pf.LABEL).alias("actual")]))
        at_risk.write.mode("overwrite").parquet(f"{out}/at_risk")
        metrics = spark.read.parquet(f"{out}/metrics")
    return metrics


def intervention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier, priority and alerts of every learner, from a model trained on this table."""
    return run_intervention_report(spark, data_dir, new_run_dir(spark, "interventions"))


def run_intervention_report(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Whole at-risk job: writes the report and the share at high risk per cohort.

    The first run trains the model and saves it with its scaling under ``out_dir``/model; later runs score
    with the saved one, so that new learners can be rated as soon as they turn up.
    """
    out = out_dir.rstrip("/")
    if not path_exists(spark, f"{out}/model"):
        rows = _split_rows(spark, data_dir)
        md.completion_pipeline(rows).save(f"{out}/model")
        rows.unpersist()
    report = ev.intervention_report(_raw(spark, data_dir), PipelineModel.load(f"{out}/model"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report")
    at_risk = F.count_if(F.col("tier") == "High Risk")
    (report.groupBy("cohort").agg(at_risk.alias("n_high_risk"), (at_risk / F.count("*")).alias("share_high_risk"))
     .write.mode("overwrite").parquet(f"{out}/cohorts"))
    return report


# ------------------------------------------------------------ stand-in scores


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.hours_model(_clean(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_hours(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(_hours(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(_hours(spark, data_dir))


def _two_models(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = _clean(spark, data_dir)
    hours = ev.hours_model(clean).select(F.lit("hours").alias("model"), "actual", "predicted")
    activity = ev.activity_model(clean).select(F.lit("activity").alias("model"), "actual",
                                               "predicted")
    return hours.unionByName(activity)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.compare_models(_two_models(spark, data_dir))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metrics_long(ev.compare_models(_two_models(spark, data_dir)))


def at_risk_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.at_risk(_hours(spark, data_dir))


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.risk_tiers(_hours(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_hours(spark, data_dir))


def intervention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.intervention_alerts(pf.drop_duplicates(_raw(spark, data_dir)))


def cohort_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.cohort_risk(_hours(spark, data_dir))


# ------------------------------------------------------------ reference SQL

_CLEAN = """
clean AS (
  SELECT DISTINCT * FROM learner_records
  WHERE student_id IS NOT NULL AND attendance_percentage IS NOT NULL
    AND NOT isnan(attendance_percentage) AND assessment_score IS NOT NULL
    AND NOT isnan(assessment_score) AND assignment_completion_rate IS NOT NULL
    AND NOT isnan(assignment_completion_rate) AND login_frequency IS NOT NULL
    AND study_hours IS NOT NULL AND NOT isnan(study_hours) AND activity_count IS NOT NULL
    AND final_completion_status IS NOT NULL AND cohort IS NOT NULL
)"""

_FEATS = ["attendance_percentage", "assessment_score", "assignment_completion_rate",
          "login_frequency", "study_hours", "activity_count"]
_NUMERIC = ["student_id", *_FEATS, "final_completion_status"]

CLEAN_LEARNER_TABLE_SQL = "WITH " + _CLEAN + "\nSELECT * FROM clean"

SELECT_FEATURES_SQL = "WITH " + _CLEAN + "\nSELECT " + ", ".join(
    ["student_id", *_FEATS, "final_completion_status"]) + " FROM clean"

DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM learner_records"

DROP_NULLS_SQL = "SELECT * FROM learner_records WHERE " + " AND ".join(
    [f"{c} IS NOT NULL" for c in _NUMERIC + ["cohort"]]
    + [f"NOT isnan({c})" for c in ["attendance_percentage", "assessment_score",
                                   "assignment_completion_rate", "study_hours"]])

DUPLICATE_COUNT_SQL = """
SELECT ((SELECT count(*) FROM learner_records)
        - (SELECT count(*) FROM (SELECT DISTINCT * FROM learner_records)))::BIGINT AS n_duplicates"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in ("attendance_percentage", "assessment_score",
                                  "assignment_completion_rate", "study_hours") else "")
    + ")::BIGINT AS n_null FROM learner_records"
    for c in _NUMERIC[:1] + _FEATS + ["final_completion_status", "cohort"])

DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS std, min({c})::DOUBLE AS min, "
    f"quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50, "
    f"quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM learner_records"
    for c in _NUMERIC)

CLASS_BALANCE_SQL = "WITH " + _CLEAN + """
SELECT final_completion_status, count(*)::BIGINT AS n,
       round(100.0 * count(*) / sum(count(*)) OVER (), 2)::DOUBLE AS percent
FROM clean GROUP BY final_completion_status"""

HEAD_ROWS_SQL = """
SELECT (row_number() OVER (ORDER BY student_id))::INTEGER AS row, * FROM
  (SELECT * FROM learner_records ORDER BY student_id LIMIT 5)"""

VALIDATE_TABLE_SQL = """
SELECT 'row_count' AS "check", count(*)::BIGINT AS observed, 1500::BIGINT AS expected,
       count(*) = 1500 AS passed FROM learner_records
UNION ALL
SELECT 'no_nulls', (""" + " + ".join(
    f"count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in ("attendance_percentage", "assessment_score",
                                  "assignment_completion_rate", "study_hours") else "") + ")"
    for c in _NUMERIC + ["cohort"]) + """)::BIGINT, 0::BIGINT,
       (""" + " + ".join(
    f"count_if({c} IS NULL"
    + (f" OR isnan({c})" if c in ("attendance_percentage", "assessment_score",
                                  "assignment_completion_rate", "study_hours") else "") + ")"
    for c in _NUMERIC + ["cohort"]) + """) = 0 FROM learner_records"""

_CORR_COLS = [*_FEATS, "final_completion_status"]

CORRELATION_MATRIX_SQL = "WITH " + _CLEAN + ",\npairs AS (" + " UNION ALL ".join(
    f"SELECT '{x}' AS column_x, '{y}' AS column_y, "
    + ("CASE WHEN corr(" + x + "::DOUBLE, " + y + "::DOUBLE) IS NOT NULL "
       "AND NOT isnan(corr(" + x + "::DOUBLE, " + y + "::DOUBLE)) THEN 1.0::DOUBLE END"
       if x == y else
       "CASE WHEN isnan(corr(" + min(x, y) + "::DOUBLE, " + max(x, y) + "::DOUBLE)) THEN NULL "
       "ELSE corr(" + min(x, y) + "::DOUBLE, " + max(x, y) + "::DOUBLE) END")
    + " AS r FROM clean" for x in _CORR_COLS for y in _CORR_COLS) + ")\nSELECT * FROM pairs"

TARGET_CORRELATIONS_SQL = "WITH r AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {i} AS pos, "
    + ("max(1.0::DOUBLE)" if c == "final_completion_status" else
       f"CASE WHEN isnan(corr({c}::DOUBLE, final_completion_status::DOUBLE)) THEN NULL "
       f"ELSE corr({c}::DOUBLE, final_completion_status::DOUBLE) END")
    + " AS r FROM learner_records" for i, c in enumerate(_NUMERIC)) + """)
SELECT column_name, r, (row_number() OVER (ORDER BY r DESC NULLS LAST, pos))::INTEGER AS rank
FROM r"""

FEATURE_HISTOGRAM_SQL = "WITH " + _CLEAN + """,
long AS (
  UNPIVOT (SELECT final_completion_status, """ + ", ".join(f"{f}::DOUBLE AS {f}" for f in _FEATS) + """
           FROM clean)
  ON """ + ", ".join(_FEATS) + """ INTO NAME feature VALUE value
),
edges AS (
  SELECT feature, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY feature
),
counts AS (
  SELECT l.feature, l.final_completion_status,
         least(floor((l.value - e.lo) / ((e.hi - e.lo) / 30)) + 1, 30)::INTEGER AS bin,
         count(*) AS n
  FROM long l JOIN edges e USING (feature) GROUP BY ALL
),
grid AS (
  SELECT DISTINCT l.feature, l.final_completion_status, b.bin::INTEGER AS bin, e.lo, e.hi
  FROM long l JOIN edges e USING (feature) CROSS JOIN range(1, 31) b(bin)
)
SELECT g.feature, g.final_completion_status, g.bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / 30) AS bin_start,
       g.lo + g.bin * ((g.hi - g.lo) / 30) AS bin_end, coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN counts c USING (feature, final_completion_status, bin)"""

_HOURS = """
hours AS (
  SELECT student_id, final_completion_status AS actual, cohort,
         1 / (1 + exp(-(study_hours - 10) / 3)) AS probability,
         (study_hours > 10)::INTEGER AS predicted
  FROM clean
)"""

CONFUSION_MATRIX_SQL = "WITH " + _CLEAN + "," + _HOURS + """
SELECT a.actual::INTEGER AS actual, p.predicted::INTEGER AS predicted,
       count(h.student_id)::BIGINT AS n
FROM (VALUES (0), (1)) a(actual) CROSS JOIN (VALUES (0), (1)) p(predicted)
LEFT JOIN hours h ON h.actual = a.actual AND h.predicted = p.predicted
GROUP BY ALL"""

_METRICS = """
  count_if(actual = 1 AND predicted = 1)::BIGINT AS tp,
  count_if(actual = 0 AND predicted = 1)::BIGINT AS fp,
  count_if(actual = 1 AND predicted = 0)::BIGINT AS fn,
  count_if(actual = 0 AND predicted = 0)::BIGINT AS tn"""

_DERIVED = """
  CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
  CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1"""

BINARY_METRICS_SQL = "WITH " + _CLEAN + "," + _HOURS + ", c AS (SELECT " + _METRICS + \
    " FROM hours)\nSELECT tp, fp, fn, tn," + _DERIVED + " FROM c"

COMPARE_MODELS_SQL = "WITH " + _CLEAN + "," + _HOURS + """,
both_models AS (
  SELECT 'hours' AS model, actual, predicted FROM hours
  UNION ALL
  SELECT 'activity', final_completion_status, (activity_count > 40)::INTEGER FROM clean
),
c AS (SELECT model, """ + _METRICS + """ FROM both_models GROUP BY model),
m AS (SELECT model, """ + _DERIVED + """ FROM c)
SELECT model, round(accuracy, 4) AS accuracy, round(precision, 4) AS precision,
       round(recall, 4) AS recall, round(f1, 4) AS f1 FROM m"""

METRICS_LONG_SQL = "WITH cm AS (" + COMPARE_MODELS_SQL + """)
SELECT model, metric, score FROM (
  UNPIVOT cm ON accuracy, precision, recall, f1 INTO NAME metric VALUE score)"""

AT_RISK_LEARNERS_SQL = "WITH " + _CLEAN + "," + _HOURS + """
SELECT (row_number() OVER (ORDER BY probability, student_id))::INTEGER AS rank, student_id,
       probability, actual
FROM hours WHERE probability < 0.40"""

RISK_TIERS_SQL = "WITH " + _CLEAN + "," + _HOURS + """
SELECT student_id, probability,
       CASE WHEN probability < 0.40 THEN 'High Risk' WHEN probability <= 0.55 THEN 'Moderate Risk'
            ELSE 'Low Risk' END AS tier
FROM hours"""

THRESHOLD_SWEEP_SQL = "WITH " + _CLEAN + "," + _HOURS + """
SELECT t.threshold, count_if(h.probability < t.threshold)::BIGINT AS n_flagged,
       count_if(h.probability < t.threshold) / count(*) AS share_flagged,
       CASE WHEN count_if(h.probability < t.threshold) = 0 THEN 0.0
            ELSE count_if(h.probability < t.threshold AND h.actual = 0)
                 / count_if(h.probability < t.threshold) END AS precision,
       CASE WHEN count_if(h.actual = 0) = 0 THEN 0.0
            ELSE count_if(h.probability < t.threshold AND h.actual = 0) / count_if(h.actual = 0)
       END AS recall
FROM (VALUES (0.30::DOUBLE), (0.40::DOUBLE), (0.50::DOUBLE)) t(threshold) CROSS JOIN hours h
GROUP BY t.threshold"""

INTERVENTION_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM learner_records)
SELECT student_id, 'low_attendance' AS alert, attendance_percentage AS value FROM d
WHERE attendance_percentage < 70
UNION ALL
SELECT student_id, 'low_assessment', assessment_score FROM d WHERE assessment_score < 50"""

COHORT_RISK_SQL = "WITH " + _CLEAN + "," + _HOURS + """
SELECT cohort, count(*)::BIGINT AS n_learners, count_if(probability < 0.40)::BIGINT AS n_at_risk,
       count_if(probability < 0.40) / count(*) AS share_at_risk, avg(probability) AS mean_probability
FROM hours GROUP BY cohort"""

TABLE_SHAPE_SQL = """
SELECT (row_number() OVER ())::INTEGER AS position, column_name, data_type,
       (SELECT count(*) FROM learner_records)::BIGINT AS n_rows, 9 AS n_columns
FROM (VALUES ('student_id', 'bigint'), ('attendance_percentage', 'double'),
             ('assessment_score', 'double'), ('assignment_completion_rate', 'double'),
             ('login_frequency', 'int'), ('study_hours', 'double'), ('activity_count', 'int'),
             ('final_completion_status', 'int'), ('cohort', 'string')) t(column_name, data_type)"""
