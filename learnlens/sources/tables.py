"""Explicit schemas of the input tables and readers for them.

Every job reads its inputs through :func:`read_table`, so each scan has a fixed
schema (no inference) and Catalyst can prune columns and push filters into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ITEM_BANK = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("competency_id", T.StringType()),
    T.StructField("sub_competency", T.StringType()),
    T.StructField("difficulty_band", T.StringType()),
    T.StructField("bloom_level", T.StringType()),
    T.StructField("item_type", T.StringType()),
    T.StructField("exposure_cap", T.IntegerType()),
    T.StructField("a", T.DoubleType()),
    T.StructField("b", T.DoubleType()),
    T.StructField("c", T.DoubleType()),
    T.StructField("calibrated", T.BooleanType()),
    T.StructField("response_count", T.LongType()),
    T.StructField("pool_pos", T.LongType()),
])

CALIB_RESPONSES = T.StructType([
    T.StructField("student_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("correct", T.IntegerType()),
])

TEST_SESSIONS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("assessment_id", T.StringType()),
    T.StructField("competency_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

ANSWER_LOG = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("assessment_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("response", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("competency_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

PROCTOR_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("faces_detected", T.IntegerType()),
    T.StructField("face_confidence", T.DoubleType()),
    T.StructField("gaze_deviation", T.DoubleType()),
    T.StructField("head_pose_yaw", T.DoubleType()),
    T.StructField("head_pose_pitch", T.DoubleType()),
])

FACE_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.DoubleType())),
    T.StructField("captured_at", T.TimestampType()),
])

LEARNER_RECORDS = T.StructType([
    T.StructField("student_id", T.LongType()),
    T.StructField("attendance_percentage", T.DoubleType()),
    T.StructField("assessment_score", T.DoubleType()),
    T.StructField("assignment_completion_rate", T.DoubleType()),
    T.StructField("login_frequency", T.IntegerType()),
    T.StructField("study_hours", T.DoubleType()),
    T.StructField("activity_count", T.IntegerType()),
    T.StructField("final_completion_status", T.IntegerType()),
    T.StructField("cohort", T.StringType()),
])

SKILL_PROFILES = T.StructType([
    T.StructField("student_index", T.LongType()),
    T.StructField("python", T.DoubleType()),
    T.StructField("ml", T.DoubleType()),
    T.StructField("dl", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("time_spent", T.DoubleType()),
    T.StructField("next_skill", T.StringType()),
])

QUIZ_QUESTIONS = T.StructType([
    T.StructField("question_id", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("difficulty", T.StringType()),
    T.StructField("question", T.StringType()),
    T.StructField("option_a", T.StringType()),
    T.StructField("option_b", T.StringType()),
    T.StructField("option_c", T.StringType()),
    T.StructField("option_d", T.StringType()),
    T.StructField("correct_answer", T.StringType()),
    T.StructField("explanation", T.StringType()),
    T.StructField("formula", T.StringType()),
])

QUIZ_SUBMISSIONS = T.StructType([
    T.StructField("submission_id", T.LongType()),
    T.StructField("student_id", T.StringType()),
    T.StructField("question_id", T.IntegerType()),
    T.StructField("answer", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

SIMILARITY_REQUESTS = T.StructType([
    T.StructField("student_index", T.LongType()),
    T.StructField("other_index", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "item_bank": ITEM_BANK,
    "calib_responses": CALIB_RESPONSES,
    "test_sessions": TEST_SESSIONS,
    "answer_log": ANSWER_LOG,
    "proctor_frames": PROCTOR_FRAMES,
    "face_captures": FACE_CAPTURES,
    "learner_records": LEARNER_RECORDS,
    "skill_profiles": SKILL_PROFILES,
    "similarity_requests": SIMILARITY_REQUESTS,
    "quiz_questions": QUIZ_QUESTIONS,
    "quiz_submissions": QUIZ_SUBMISSIONS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a data folder (one Parquet dataset per table)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def read_stream(spark: SparkSession, path: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Open a Parquet folder (or a single Parquet file) of table ``name`` as a stream.

    A file stream watches a folder; a single file is streamed by watching its
    folder with a filter on the file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)
