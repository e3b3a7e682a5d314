"""Adaptive-test session jobs: answer resolution, ability, stop rule and score reports.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` with explicit schemas and returns the result DataFrame. The SQL
constants beside them state the same results for DuckDB and are used by the
tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens import sql_common as S
from learnlens.operators import ability as ab
from learnlens.operators import answers as an
from learnlens.operators import items as it
from learnlens.plans.items import CALIBRATED_BANK_CTE, run_calibration
from learnlens.session import path_exists
from learnlens.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "item_bank"), read_table(spark, data_dir, "test_sessions"),
            read_table(spark, data_dir, "answer_log"))


def estimate_ability(spark: SparkSession, data_dir: str) -> DataFrame:
    """EAP ability and prior-grid standard error for every roster session."""
    return ab.estimate_ability(*_inputs(spark, data_dir))


def estimate_ability_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """EAP ability with the posterior standard deviation as its standard error."""
    return ab.estimate_ability(*_inputs(spark, data_dir), sem_method="posterior")


def ability_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab.ability_trajectory(*_inputs(spark, data_dir))


def stop_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab.stop_decision(ab.estimate_ability(*_inputs(spark, data_dir)))


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab.final_scores(*_inputs(spark, data_dir))


def score_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab.score_band_distribution(ab.final_scores(*_inputs(spark, data_dir)))


def session_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the item bank from the response log, then score every session with it."""
    items, sessions, answers = _inputs(spark, data_dir)
    calibrated = it.calibrate_items(items, read_table(spark, data_dir, "calib_responses"))
    return ab.final_scores(calibrated, sessions, answers)


def run_session_scoring(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> DataFrame:
    """Calibrate the item bank, keep it as ``version``, and write the report of all sessions scored with it.

    The report is ``score_report/version=<v>``. A version that is already
    published stays as it is. Returns the written report.
    """
    target = f"{out_dir.rstrip('/')}/score_report/version={version}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        _, sessions, answers = _inputs(spark, data_dir)
        bank = run_calibration(spark, data_dir, out_dir, version)
        ab.final_scores(bank, sessions, answers).write.parquet(target)
    return spark.read.parquet(target)


def resolve_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.resolve_answers(*_inputs(spark, data_dir))


def ingest_answer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.answer_status(*_inputs(spark, data_dir))


def run_answer_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Append valid answers to the table ``clean`` and all others, with their status, to ``quarantine``.

    Answers that a table holds already aren't added again, so that a repeated or
    restarted run neither loses nor doubles any. A quarantined answer whose item or
    session has become known since is added to the clean table and stays in quarantine
    too. Returns the clean table.
    """
    checked = ingest_answer_log(spark, data_dir)
    valid = F.col("status") == an.STATUS_OK
    clean, quarantine = (f"{out_dir.rstrip('/')}/{name}" for name in ("clean", "quarantine"))
    for path, rows in ((clean, checked.where(valid)), (quarantine, checked.where(~valid))):
        if path_exists(spark, path):
            held = spark.read.schema(rows.schema).parquet(path).select(F.col("answer_id").alias("_held"))
            rows = rows.join(held, F.col("answer_id").eqNullSafe(F.col("_held")), "left_anti")
        rows.write.mode("append").parquet(path)
    return spark.read.parquet(clean)


def exposure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.exposure_counts(*_inputs(spark, data_dir))


def exposure_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.exposure_asof(*_inputs(spark, data_dir))


def overexposed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.overexposed_items(*_inputs(spark, data_dir))


def session_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.session_answer_summary(*_inputs(spark, data_dir))


def answer_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.answer_log_quality(*_inputs(spark, data_dir))


_ABILITY_BASE = f"WITH {S.DISTINCT_ANSWERS},{S.GRID},"

ESTIMATE_ABILITY_SQL = _ABILITY_BASE + S.ability_cte() + """
SELECT r.student_id, r.assessment_id, coalesce(a.n_answers, 0)::BIGINT AS n_answers,
       coalesce(a.theta, 0.0) AS theta, coalesce(a.sem, 1.0) AS sem
FROM roster r LEFT JOIN ability a USING (student_id, assessment_id)"""

ESTIMATE_ABILITY_POSTERIOR_SQL = _ABILITY_BASE + S.ability_cte(posterior=True) + """
SELECT r.student_id, r.assessment_id, coalesce(a.n_answers, 0)::BIGINT AS n_answers,
       coalesce(a.theta, 0.0) AS theta, coalesce(a.sem, 1.0) AS sem
FROM roster r LEFT JOIN ability a USING (student_id, assessment_id)"""

STOP_DECISION_SQL = _ABILITY_BASE + S.ability_cte() + """,
est AS (
  SELECT r.student_id, r.assessment_id, coalesce(a.n_answers, 0)::BIGINT AS n_answers,
         coalesce(a.sem, 1.0) AS sem
  FROM roster r LEFT JOIN ability a USING (student_id, assessment_id)
)
SELECT student_id, assessment_id, n_answers, sem,
       (n_answers >= 30 OR (n_answers >= 5 AND sem <= 0.30)) AS stop_test,
       CASE WHEN n_answers >= 30 THEN 'max_items_reached'
            WHEN n_answers >= 5 AND sem <= 0.30 THEN 'precision_target_met' ELSE '' END
         AS stop_reason
FROM est"""

# Trajectory: every counted answer paired with the earlier-or-equal answers of its session.
ABILITY_TRAJECTORY_SQL = f"WITH {S.DISTINCT_ANSWERS},{S.GRID}," + """
steps AS (
  SELECT answer_id AS step_answer_id, student_id, assessment_id, item_id AS step_item_id,
         row_number() OVER (PARTITION BY student_id, assessment_id ORDER BY answer_id) AS step
  FROM counted
),
history AS (
  SELECT s.step_answer_id, s.step, s.step_item_id, c.*
  FROM steps s JOIN counted c
    ON c.student_id = s.student_id AND c.assessment_id = s.assessment_id
   AND c.answer_id <= s.step_answer_id
),""" + S.ability_cte(source="history", keys="step_answer_id, student_id, assessment_id",
                      name="traj") + """
SELECT s.step_answer_id AS answer_id, s.student_id, s.assessment_id, s.step_item_id AS item_id,
       s.step::BIGINT AS step, t.theta, t.sem
FROM steps s JOIN traj t USING (step_answer_id, student_id, assessment_id)"""

FINAL_SCORES_SQL = f"WITH {S.DISTINCT_ANSWERS},{S.GRID}," + """
steps AS (
  SELECT answer_id AS step_answer_id, student_id, assessment_id,
         row_number() OVER (PARTITION BY student_id, assessment_id ORDER BY answer_id) AS step
  FROM counted
),
history AS (
  SELECT s.step_answer_id, s.step, c.*
  FROM steps s JOIN counted c
    ON c.student_id = s.student_id AND c.assessment_id = s.assessment_id
   AND c.answer_id <= s.step_answer_id
),""" + S.ability_cte(source="history", keys="step_answer_id, student_id, assessment_id",
                      name="traj") + """,
per AS (
  SELECT s.student_id, s.assessment_id, max(s.step) AS n,
         arg_max(t.theta, s.step) AS theta, arg_max(t.sem, s.step) AS sem,
         bool_or(s.step >= 5 AND t.sem <= 0.30) AS precise
  FROM steps s JOIN traj t USING (step_answer_id, student_id, assessment_id)
  GROUP BY ALL
),
fin AS (
  SELECT r.student_id, r.assessment_id, coalesce(p.theta, 0.0) AS ability_estimate,
         coalesce(p.sem, 1.0) AS sem, coalesce(p.n, 0)::BIGINT AS items_administered,
         coalesce(p.precise, false) AS precise
  FROM roster r LEFT JOIN per p USING (student_id, assessment_id)
)
SELECT student_id, assessment_id, ability_estimate, sem, """ + \
    S.scaled_score("ability_estimate") + " AS scaled_score, " + \
    S.percentile("ability_estimate") + " AS percentile, " + \
    S.band(S.scaled_score("ability_estimate")) + """ AS performance_band,
       items_administered,
       CASE WHEN items_administered >= 30 THEN 'max_items_reached'
            WHEN precise THEN 'precision_target_met' ELSE '' END AS stopped_reason
FROM fin"""

SCORE_BAND_DISTRIBUTION_SQL = "WITH fs AS (" + FINAL_SCORES_SQL + """),
per AS (
  SELECT assessment_id, performance_band, count(*)::BIGINT AS n_sessions,
         avg(scaled_score) AS mean_scaled_score
  FROM fs GROUP BY assessment_id, performance_band
)
SELECT assessment_id, performance_band, n_sessions,
       n_sessions / sum(n_sessions) OVER (PARTITION BY assessment_id) AS share,
       mean_scaled_score
FROM per"""

RESOLVE_ANSWERS_SQL = """
WITH answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
sess AS (SELECT DISTINCT ON (student_id, assessment_id) student_id, assessment_id,
                competency_id FROM test_sessions)
SELECT an.answer_id, an.student_id, an.assessment_id, an.item_id, an.response,
       s.competency_id AS session_competency_id, i.difficulty_band, i.bloom_level,
       i.a, i.b, i.c,
       CASE WHEN s.student_id IS NULL THEN 'Session not found'
            WHEN i.item_id IS NULL THEN 'Item ' || an.item_id || ' not found' END AS error
FROM answers an
LEFT JOIN sess s USING (student_id, assessment_id)
LEFT JOIN item_bank i ON i.item_id = an.item_id"""

INGEST_ANSWER_LOG_SQL = """
WITH answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
roster AS (SELECT DISTINCT student_id, assessment_id FROM test_sessions)
SELECT an.answer_id, an.student_id, an.assessment_id, an.item_id, an.response, an.seq,
       an.competency_id, an.event_time,
       CASE WHEN r.student_id IS NULL THEN 'unknown_session'
            WHEN i.item_id IS NULL THEN 'unknown_item'
            WHEN an.response IS NULL OR an.response NOT IN (0, 1) THEN 'bad_response'
            ELSE 'ok' END AS status
FROM answers an
LEFT JOIN roster r USING (student_id, assessment_id)
LEFT JOIN (SELECT DISTINCT item_id FROM item_bank) i ON i.item_id = an.item_id"""

EXPOSURE_COUNTS_SQL = f"WITH {S.DISTINCT_ANSWERS}" + """
SELECT i.item_id, count(c.answer_id)::BIGINT AS exposure, i.exposure_cap
FROM item_bank i LEFT JOIN counted c ON c.item_id = i.item_id
GROUP BY ALL"""

EXPOSURE_ASOF_SQL = f"WITH {S.DISTINCT_ANSWERS}" + """
SELECT answer_id, item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY answer_id))::BIGINT AS exposure_after,
       row_number() OVER (PARTITION BY item_id ORDER BY answer_id) >= exposure_cap AS reached_cap
FROM counted"""

OVEREXPOSED_ITEMS_SQL = f"WITH {S.DISTINCT_ANSWERS}" + """,
ex AS (
  SELECT i.item_id, i.competency_id, count(c.answer_id)::BIGINT AS exposure, i.exposure_cap
  FROM item_bank i LEFT JOIN counted c ON c.item_id = i.item_id GROUP BY ALL
)
SELECT item_id, competency_id, exposure, exposure_cap, (exposure - exposure_cap)::BIGINT AS over
FROM ex WHERE exposure >= exposure_cap"""

SESSION_ANSWER_SUMMARY_SQL = """
WITH answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
roster AS (SELECT DISTINCT student_id, assessment_id FROM test_sessions),
marked AS (
  SELECT an.*, i.item_id IS NOT NULL AS known,
         CASE WHEN i.item_id IS NOT NULL THEN
           row_number() OVER (PARTITION BY an.student_id, an.assessment_id, an.item_id,
                              i.item_id IS NOT NULL ORDER BY an.answer_id) END AS nth_of_item,
         CASE WHEN i.item_id IS NOT NULL THEN
           row_number() OVER (PARTITION BY an.student_id, an.assessment_id,
                              i.item_id IS NOT NULL ORDER BY an.answer_id) END AS nth_counted
  FROM answers an JOIN roster USING (student_id, assessment_id)
  LEFT JOIN (SELECT DISTINCT item_id FROM item_bank) i ON i.item_id = an.item_id
),
per AS (
  SELECT student_id, assessment_id, count(*) AS n_received, count_if(known) AS n_counted,
         count_if(nth_of_item > 1) AS n_repeat_item, count_if(nth_counted > 30) AS n_after_stop,
         min(event_time) AS first_answer_at, max(event_time) AS last_answer_at
  FROM marked GROUP BY ALL
)
SELECT r.student_id, r.assessment_id, coalesce(n_received, 0)::BIGINT AS n_received,
       coalesce(n_counted, 0)::BIGINT AS n_counted,
       (coalesce(n_received, 0) - coalesce(n_counted, 0))::BIGINT AS n_unknown_item,
       coalesce(n_repeat_item, 0)::BIGINT AS n_repeat_item,
       coalesce(n_after_stop, 0)::BIGINT AS n_after_stop, first_answer_at, last_answer_at
FROM roster r LEFT JOIN per USING (student_id, assessment_id)"""

ANSWER_LOG_QUALITY_SQL = """
WITH rows_per AS (SELECT answer_id, count(*) AS n_rows FROM answer_log GROUP BY 1),
answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
roster AS (SELECT DISTINCT student_id, assessment_id FROM test_sessions),
st AS (
  SELECT an.answer_id, an.event_time,
         CASE WHEN r.student_id IS NULL THEN 'unknown_session'
              WHEN i.item_id IS NULL THEN 'unknown_item'
              WHEN an.response IS NULL OR an.response NOT IN (0, 1) THEN 'bad_response'
              ELSE 'ok' END AS status,
         coalesce(an.event_time < max(an.event_time) OVER (ORDER BY an.answer_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late
  FROM answers an
  LEFT JOIN roster r USING (student_id, assessment_id)
  LEFT JOIN (SELECT DISTINCT item_id FROM item_bank) i ON i.item_id = an.item_id
)
SELECT status, count(*)::BIGINT AS n_answers, sum(n_rows - 1)::BIGINT AS n_redelivered,
       count_if(late)::BIGINT AS n_late
FROM st JOIN rows_per USING (answer_id) GROUP BY ALL"""

# The flagship report is final_scores over the calibrated bank.
SESSION_SCORE_REPORT_SQL = FINAL_SCORES_SQL.replace(
    "JOIN item_bank i ON i.item_id = an.item_id", "JOIN calibrated i ON i.item_id = an.item_id"
).replace("WITH ", "WITH " + CALIBRATED_BANK_CTE + ",", 1)


def item_fit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each item's stored parameters against the live answers to find leaked, broken or badly calibrated items."""
    items, roster, log = _inputs(spark, data_dir)
    counted = an.counted_answers(items, roster, log, by_session=False)
    return it.item_fit(items, counted, ab.estimate_ability(items, roster, log))


ITEM_FIT_REPORT_SQL = f"WITH {S.DISTINCT_ANSWERS},{S.GRID}," + S.ability_cte() + f""",
x AS (
  SELECT c.item_id, CASE WHEN c.response = 1 THEN 1.0::DOUBLE ELSE 0.0 END AS x, {S.p3pl('s.theta', 'c.a', 'c.b', 'c.c')} AS p
  FROM counted c JOIN ability s USING (student_id, assessment_id)
),
f AS (SELECT item_id, count(*) AS n, avg(x) AS share, avg(p) AS expected, sum(x - p) AS over, sum(p * (1 - p)) AS v FROM x GROUP BY item_id)
SELECT i.item_id, coalesce(n, 0)::BIGINT AS n_answers, share AS share_correct, expected AS expected_share,
       CASE WHEN v > 0 THEN over / sqrt(v) END AS z
FROM item_bank i LEFT JOIN f USING (item_id)"""
