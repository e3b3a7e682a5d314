"""Whole jobs that write tables: round trips of what they write."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from learnlens.plans import items, learners, proctoring, recommend, sessions
from learnlens.sources import files
from learnlens.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_calibration_publishes_bank_and_json(spark, small_dir):
    out = tempfile.mkdtemp(prefix="calibration-")
    expected = items.calibrate_item_bank(spark, small_dir)
    first = _rows(items.run_calibration(spark, small_dir, out, version="v1")
                  .select(*expected.columns))
    again = _rows(items.run_calibration(spark, small_dir, out, version="v1")
                  .select(*expected.columns))
    assert first == again == _rows(expected)
    exported = files.read_item_pool_json(spark, f"{out}/item_pool_json/version=v1")
    assert sorted(exported.columns) == sorted(files.ITEM_POOL_FIELDS)
    assert _rows(exported.select(*files.ITEM_POOL_FIELDS)) == _rows(
        expected.select(*files.ITEM_POOL_FIELDS))


def test_scoring_keeps_the_bank_version_and_its_report(spark, small_dir):
    out = tempfile.mkdtemp(prefix="scoring-")
    first = _rows(sessions.run_session_scoring(spark, small_dir, out, version="v1"))
    assert first == _rows(sessions.run_session_scoring(spark, small_dir, out, version="v1"))
    assert first == _rows(sessions.session_score_report(spark, small_dir))
    bank = items.calibrate_item_bank(spark, small_dir)
    assert _rows(spark.read.parquet(f"{out}/items/version=v1").select(*bank.columns)) == _rows(bank)


def test_answer_ingest_adds_each_answer_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    for _ in range(2):
        clean = sessions.run_answer_ingest(spark, odd_dir, out)
        quarantine = spark.read.parquet(f"{out}/quarantine")
        assert clean.where("status != 'ok'").isEmpty() and quarantine.where("status = 'ok'").isEmpty()
        assert _rows(clean.unionByName(quarantine)) == _rows(sessions.ingest_answer_log(spark, odd_dir))


def test_clean_learner_csv_round_trip(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="clean-")
    counts = {r["stage"]: r["n_rows"] for r in
              learners.run_clean_learner_table(spark, odd_dir, out).collect()}
    raw = read_table(spark, odd_dir, "learner_records")
    clean = learners.clean_learner_table(spark, odd_dir)
    assert counts == {"before": raw.count(), "after": clean.count()}
    written = files.read_csv(spark, f"{out}/clean_learners", raw.schema)
    assert _rows(written) == _rows(clean)
    for name in ("table_shape", "describe_columns", "null_counts", "duplicate_count"):
        assert os.path.isdir(f"{out}/profile/{name}")


def test_quiz_progress_log_keeps_repeats_and_one_header_per_part(spark, small_dir):
    log = tempfile.mkdtemp(prefix="progress-") + "/log"
    proctoring.run_quiz_grading(spark, small_dir, log)
    proctoring.run_quiz_grading(spark, small_dir, log)
    graded = proctoring.grade_quiz_submissions(spark, small_dir)
    back = files.read_progress(spark, log, {"submission_id": "bigint", "student_id": "string"})
    assert back.count() == 2 * graded.count()
    assert back.where(F.col("question") == "question").count() == 0


def test_proctoring_job_ignores_repeated_deliveries(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="proctoring-")
    report = proctoring.run_proctoring(spark, odd_dir, out)
    assert _rows(report) == _rows(proctoring.proctoring_report(spark, odd_dir))
    signals = spark.read.parquet(f"{out}/frame_signals")
    assert _rows(signals) == _rows(proctoring.frame_signals(spark, odd_dir))


def test_recommendation_table(spark, small_dir):
    out = tempfile.mkdtemp(prefix="recommend-")
    written = recommend.run_recommendations(spark, small_dir, out)
    assert _rows(written) == _rows(recommend.recommend_skills(spark, small_dir))


def test_completion_job_writes_models_and_reports(spark, small_dir):
    out = tempfile.mkdtemp(prefix="models-")
    metrics = learners.run_completion_models(spark, small_dir, out).collect()
    assert len(metrics) == 3
    n = learners.clean_learner_table(spark, small_dir).count()
    assert all(r["n_test"] == -(-n // 5) and r["n_train"] + r["n_test"] == n for r in metrics)
    for name in ("split", "metrics", "feature_importance", "at_risk", "clean_learners",
                 "models/logistic_regression", "models/decision_tree", "models/random_forest"):
        assert os.path.isdir(f"{out}/{name}"), name
    at_risk = spark.read.parquet(f"{out}/at_risk").collect()
    assert all(r["probability"] < 0.40 for r in at_risk)
