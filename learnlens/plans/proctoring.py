"""Proctoring and quiz jobs.

Each query function takes ``(spark, data_dir)`` and returns a DataFrame;
:func:`run_proctoring` and :func:`run_quiz_grading` are the whole jobs that
also write their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import ability as ab
from learnlens.operators import proctoring as pr
from learnlens.operators import quiz as qz
from learnlens.sources import files
from learnlens.sources.tables import read_table


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.analyze_frames(read_table(spark, data_dir, "proctor_frames"))


def analyze_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return _frames(spark, data_dir)


def frame_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.frame_signals(_frames(spark, data_dir))


def proctoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.proctoring_summary(_frames(spark, data_dir))


def first_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.first_signals(pr.frame_signals(_frames(spark, data_dir)))


def verify_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.verify_identity(read_table(spark, data_dir, "face_captures")).drop("captured_at")


def proctoring_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.proctoring_report(_frames(spark, data_dir),
                                pr.verify_identity(read_table(spark, data_dir, "face_captures")),
                                read_table(spark, data_dir, "test_sessions"))


def run_proctoring(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Whole proctoring job: write per-frame signals, identity verdicts and the session report.

    Frames are deduplicated on (session_id, frame_id) first, so repeated
    deliveries change no output. Returns the report read back from storage.
    """
    out = out_dir.rstrip("/")
    analyzed = _frames(spark, data_dir)
    pr.frame_signals(analyzed).write.mode("overwrite").parquet(f"{out}/frame_signals")
    verdicts = pr.verify_identity(read_table(spark, data_dir, "face_captures"))
    verdicts.write.mode("overwrite").parquet(f"{out}/identity_verdicts")
    report = pr.proctoring_report(analyzed, spark.read.parquet(f"{out}/identity_verdicts"),
                                  read_table(spark, data_dir, "test_sessions"))
    report.write.mode("overwrite").parquet(f"{out}/session_report")
    return spark.read.parquet(f"{out}/session_report")


def integrity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "item_bank")
    sessions = read_table(spark, data_dir, "test_sessions")
    answers = read_table(spark, data_dir, "answer_log")
    return pr.integrity_review(ab.final_scores(items, sessions, answers),
                               pr.proctoring_summary(_frames(spark, data_dir)),
                               pr.verify_identity(read_table(spark, data_dir, "face_captures")))


def _graded(spark: SparkSession, data_dir: str) -> DataFrame:
    return qz.grade_submissions(read_table(spark, data_dir, "quiz_questions"),
                                read_table(spark, data_dir, "quiz_submissions"))


def grade_quiz_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _graded(spark, data_dir)


def run_quiz_grading(spark: SparkSession, data_dir: str, progress_dir: str) -> DataFrame:
    """Grade all submissions, append them to the progress log and return the unknown ones."""
    files.append_progress(_graded(spark, data_dir), progress_dir, ["submission_id", "student_id"])
    return qz.unknown_question_submissions(read_table(spark, data_dir, "quiz_questions"),
                                           read_table(spark, data_dir, "quiz_submissions"))


def quiz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return qz.quiz_scores(_graded(spark, data_dir))


def quiz_topic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return qz.quiz_topic_accuracy(_graded(spark, data_dir))


def quiz_question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return qz.quiz_question_stats(_graded(spark, data_dir))


_FRAMES = """
frames AS (
  SELECT * FROM proctor_frames QUALIFY row_number() OVER (PARTITION BY session_id, frame_id) = 1
),
sig AS (
  SELECT f.session_id, f.frame_id, f.timestamp_ms, f.faces_detected, f.face_confidence,
         list_filter([
           CASE WHEN f.faces_detected = 0 THEN {'type': 'NO_FACE_DETECTED', 'severity': 'HIGH',
                 'face_count': NULL::INTEGER, 'yaw': NULL::DOUBLE, 'pitch': NULL::DOUBLE,
                 'deviation': NULL::DOUBLE, 'frame_id': f.frame_id, 'timestamp_ms': f.timestamp_ms}
                WHEN f.faces_detected > 1 THEN {'type': 'MULTIPLE_FACE_DETECTED', 'severity': 'HIGH',
                 'face_count': f.faces_detected, 'yaw': NULL::DOUBLE, 'pitch': NULL::DOUBLE,
                 'deviation': NULL::DOUBLE, 'frame_id': f.frame_id, 'timestamp_ms': f.timestamp_ms}
           END,
           CASE WHEN abs(f.head_pose_yaw) > 30 OR abs(f.head_pose_pitch) > 25 THEN
                {'type': 'SUSPICIOUS_HEAD_MOVEMENT', 'severity': 'MEDIUM', 'face_count': NULL::INTEGER,
                 'yaw': f.head_pose_yaw, 'pitch': f.head_pose_pitch, 'deviation': NULL::DOUBLE,
                 'frame_id': f.frame_id, 'timestamp_ms': f.timestamp_ms} END,
           CASE WHEN f.gaze_deviation > 0.7 THEN
                {'type': 'GAZE_AWAY', 'severity': 'LOW', 'face_count': NULL::INTEGER,
                 'yaw': NULL::DOUBLE, 'pitch': NULL::DOUBLE, 'deviation': f.gaze_deviation,
                 'frame_id': f.frame_id, 'timestamp_ms': f.timestamp_ms} END
         ], lambda x: x IS NOT NULL) AS signals
  FROM frames f
)"""

ANALYZE_FRAMES_SQL = "WITH " + _FRAMES + """
SELECT *, len(signals) = 0 AS clean_frame FROM sig"""

_FLAT = _FRAMES + """,
flat AS (
  SELECT session_id, s.frame_id, (pos - 1)::INTEGER AS position, s.timestamp_ms, s.type,
         s.severity, s.face_count, s.yaw, s.pitch, s.deviation
  FROM (SELECT session_id, unnest(signals) AS s,
               unnest(range(1, len(signals) + 1)) AS pos FROM sig)
)"""

FRAME_SIGNALS_SQL = "WITH " + _FLAT + "\nSELECT * FROM flat"

PROCTORING_SUMMARY_SQL = "WITH " + _FRAMES + """
SELECT session_id, count(*)::BIGINT AS n_frames, count_if(len(signals) = 0)::BIGINT AS n_clean,
       count_if(len(signals) > 0)::BIGINT AS n_flagged, sum(len(signals))::BIGINT AS n_signals
FROM sig GROUP BY session_id"""

FIRST_SIGNALS_SQL = "WITH " + _FLAT + """
SELECT session_id, rank::INTEGER AS rank, frame_id, position, timestamp_ms, type, severity
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY frame_id, position) AS rank
      FROM flat) WHERE rank <= 5"""

GRADE_QUIZ_SUBMISSIONS_SQL = """
WITH subs AS (
  SELECT * FROM quiz_submissions QUALIFY row_number() OVER (PARTITION BY submission_id) = 1
),
g AS (
  SELECT s.submission_id, s.student_id, s.question_id, q.question,
         CASE WHEN s.answer = q.option_a THEN 'A' WHEN s.answer = q.option_b THEN 'B'
              WHEN s.answer = q.option_c THEN 'C' ELSE 'D' END AS selected_answer,
         q.correct_answer, q.topic, q.difficulty, q.explanation, q.formula
  FROM subs s JOIN quiz_questions q USING (question_id)
)
SELECT submission_id, student_id, question_id, question, selected_answer, correct_answer,
       CASE WHEN selected_answer = correct_answer THEN 'Correct' ELSE 'Wrong' END AS result,
       topic, difficulty, explanation, formula
FROM g"""

QUIZ_SCORES_SQL = "WITH gr AS (" + GRADE_QUIZ_SUBMISSIONS_SQL + """)
SELECT student_id, count(*)::BIGINT AS n_answered, count_if(result = 'Correct')::BIGINT AS n_correct,
       count_if(result = 'Correct') / count(*) AS accuracy
FROM gr GROUP BY student_id"""

QUIZ_TOPIC_ACCURACY_SQL = "WITH gr AS (" + GRADE_QUIZ_SUBMISSIONS_SQL + """)
SELECT topic, difficulty, count(*)::BIGINT AS n_answered,
       count_if(result = 'Correct')::BIGINT AS n_correct,
       count_if(result = 'Correct') / count(*) AS accuracy,
       count(DISTINCT student_id)::BIGINT AS n_learners
FROM gr GROUP BY topic, difficulty"""

QUIZ_QUESTION_STATS_SQL = "WITH gr AS (" + GRADE_QUIZ_SUBMISSIONS_SQL + """)
SELECT question_id, count(*)::BIGINT AS n_answered,
       count_if(result = 'Correct')::BIGINT AS n_correct,
       count_if(result = 'Correct') / count(*) AS accuracy,
       count_if(selected_answer = 'A')::BIGINT AS n_a, count_if(selected_answer = 'B')::BIGINT AS n_b,
       count_if(selected_answer = 'C')::BIGINT AS n_c, count_if(selected_answer = 'D')::BIGINT AS n_d
FROM gr GROUP BY question_id"""

_VERDICTS = """
reg AS (
  SELECT student_id, capture_id AS registered_capture_id, embedding AS r
  FROM face_captures WHERE source = 'registration'
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY captured_at DESC, capture_id DESC) = 1
),
pairs AS (
  SELECT l.capture_id, l.student_id, l.captured_at, g.registered_capture_id, g.r,
         l.embedding AS v
  FROM face_captures l JOIN reg g USING (student_id) WHERE l.source = 'live_capture'
),
cos AS (
  SELECT *,
    CASE WHEN r IS NULL OR v IS NULL THEN NULL
         WHEN sqrt(list_sum(list_transform(r, lambda x: x * x))) = 0
           OR sqrt(list_sum(list_transform(v, lambda x: x * x))) = 0 THEN 0.0
         ELSE list_sum(list_transform(range(1, least(len(r), len(v)) + 1), lambda i: r[i] * v[i]))
              / (sqrt(list_sum(list_transform(r, lambda x: x * x)))
                 * sqrt(list_sum(list_transform(v, lambda x: x * x)))) END AS c
  FROM pairs
),
verdicts AS (
  SELECT capture_id, student_id, registered_capture_id,
         coalesce(NOT isnan(c) AND c >= 0.85, false) AS identity_verified,
         round(c, 4) AS similarity_score, round(100 * c, 2) AS confidence_pct,
         0.85::DOUBLE AS threshold,
         CASE WHEN coalesce(NOT isnan(c) AND c >= 0.85, false) THEN 'ALLOW_SESSION'
              ELSE 'BLOCK_SESSION' END AS action,
         'Face match confidence ' || CAST(round(100 * c, 2) AS VARCHAR) || '% — '
           || CASE WHEN coalesce(NOT isnan(c) AND c >= 0.85, false) THEN 'above' ELSE 'below' END
           || ' threshold 85.0%' AS reason,
         captured_at
  FROM cos
)"""

VERIFY_IDENTITY_SQL = "WITH " + _VERDICTS + """
SELECT capture_id, student_id, registered_capture_id, identity_verified, similarity_score,
       confidence_pct, threshold, action, reason FROM verdicts"""

PROCTORING_REPORT_SQL = "WITH " + _FRAMES + "," + _VERDICTS + """,
act AS (
  SELECT student_id, action AS identity_action FROM verdicts
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY captured_at DESC, capture_id DESC) = 1
),
per AS (
  SELECT session_id, count(*)::BIGINT AS n_frames, count_if(len(signals) = 0)::BIGINT AS n_clean,
         count_if(len(signals) > 0)::BIGINT AS n_flagged, sum(len(signals))::BIGINT AS n_signals,
         sum(len(list_filter(signals, lambda s: s.severity = 'HIGH')))::BIGINT AS n_high,
         sum(len(list_filter(signals, lambda s: s.severity = 'MEDIUM')))::BIGINT AS n_medium,
         sum(len(list_filter(signals, lambda s: s.severity = 'LOW')))::BIGINT AS n_low
  FROM sig GROUP BY session_id
)
SELECT p.session_id, split_part(p.session_id, '::', 1) AS student_id,
       p.session_id IN (SELECT session_id FROM test_sessions) AS known_session,
       n_frames, n_clean, n_flagged, n_signals, n_high, n_medium, n_low, a.identity_action
FROM per p LEFT JOIN act a ON a.student_id = split_part(p.session_id, '::', 1)"""


def quiz_revision_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study sheet of each learner: the questions last answered wrongly."""
    questions = read_table(spark, data_dir, "quiz_questions")
    return qz.revision_list(questions, qz.grade_submissions(questions, read_table(spark, data_dir, "quiz_submissions")))


QUIZ_REVISION_LIST_SQL = "WITH gr AS (" + GRADE_QUIZ_SUBMISSIONS_SQL + """),
r AS (
  SELECT *, count(*) OVER p AS n_attempts, count_if(result = 'Wrong') OVER p AS n_wrong,
         row_number() OVER (PARTITION BY student_id, question_id ORDER BY submission_id DESC) AS k
  FROM gr WINDOW p AS (PARTITION BY student_id, question_id)
)
SELECT student_id, question_id, topic, difficulty, question, selected_answer, correct_answer, explanation, formula,
       n_attempts::BIGINT AS n_attempts, n_wrong::BIGINT AS n_wrong
FROM r WHERE k = 1 AND result = 'Wrong'"""


def shared_face_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Faces that are registered under more than one student id."""
    return pr.shared_faces(read_table(spark, data_dir, "face_captures"))


SHARED_FACE_REGISTRATIONS_SQL = """
WITH reg AS (
  SELECT capture_id, student_id, embedding AS e, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS n
  FROM face_captures
  WHERE source = 'registration' AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x))) = 0
),
p AS (
  SELECT a.capture_id, b.capture_id AS other_capture_id, a.student_id, b.student_id AS other_student_id,
         CASE WHEN a.n = 0 OR b.n = 0 THEN 0 ELSE
           list_dot_product(a.e[:least(len(a.e), len(b.e))], b.e[:least(len(a.e), len(b.e))]) / (a.n * b.n) END AS c
  FROM reg a JOIN reg b ON a.capture_id < b.capture_id AND a.student_id != b.student_id
)
SELECT capture_id, other_capture_id, student_id, other_student_id, round(c, 4) AS similarity_score FROM p WHERE c >= 0.85"""
