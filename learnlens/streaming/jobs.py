"""Structured Streaming jobs: proctoring frames, adaptive-test answers and quiz submissions.

Each ``*_job`` reads a folder (or file) of Parquet as a stream with a fixed
schema, processes every micro-batch exactly once (see
:mod:`learnlens.streaming.incremental`) and writes its tables under
``out_dir``. The ``read_*`` functions turn those tables into the current
result. Running a job again on the same ``out_dir`` resumes from its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.functions import irt
from learnlens.operators import ability as ab
from learnlens.operators import answers as an
from learnlens.operators import proctoring as pr
from learnlens.operators import quiz as qz
from learnlens.sources import files
from learnlens.sources.tables import read_stream
from learnlens.streaming.incremental import RunningTable, append_batch, new_rows, run_available

WINDOW = "1 minute"


def _p(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


# ------------------------------------------------------------------ frames


def frames_job(spark: SparkSession, frames_path: str, out_dir: str,
               max_files_per_trigger: int | None = None) -> None:
    """Per batch of new frames: signals, per-session and per-minute partial counts."""
    stream = read_stream(spark, frames_path, "proctor_frames", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, _p(out_dir, "seen_frames"), ["session_id", "frame_id"],
                         "event_time", batch_id)
        analyzed = pr.analyze_frames(fresh).join(
            fresh.select("session_id", "frame_id", "event_time"), ["session_id", "frame_id"])
        append_batch(pr.frame_signals(analyzed), _p(out_dir, "signals"), batch_id)
        _summary(out_dir).add(pr.proctoring_summary(analyzed), batch_id)
        windows = analyzed.groupBy("session_id", F.window("event_time", WINDOW).alias("w")).agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.count_if(~F.col("clean_frame")).alias("n_flagged"),
            F.sum(F.size("signals")).cast("long").alias("n_signals"))
        _windows(out_dir).add(windows.select("session_id", F.col("w.start").alias("window_start"),
                                             "n_frames", "n_flagged", "n_signals"), batch_id)
        fresh.unpersist()

    run_available(stream, handle, _p(out_dir, "_checkpoint"))


def read_signals(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(_p(out_dir, "signals")).drop("batch_id")


def _sums(path: str, keys: list[str], values: list[str]) -> RunningTable:
    """A running table of sums by key."""
    return RunningTable(path, lambda df: df.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values]))


def _summary(out_dir: str) -> RunningTable:
    return _sums(_p(out_dir, "summary"), ["session_id"], ["n_frames", "n_clean", "n_flagged", "n_signals"])


def _windows(out_dir: str) -> RunningTable:
    return _sums(_p(out_dir, "windows"), ["session_id", "window_start"], ["n_frames", "n_flagged", "n_signals"])


def read_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return _summary(out_dir).current(spark)


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    per = _windows(out_dir).current(spark)
    return per.select("session_id", "window_start",
                      (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"),
                      "n_frames", "n_flagged", "n_signals")


# ----------------------------------------------------------------- answers


def answers_job(spark: SparkSession, answers_path: str, item_bank: DataFrame,
                test_sessions: DataFrame, out_dir: str,
                max_files_per_trigger: int | None = None) -> None:
    """Per batch of new answers: validated rows, quarantine, exposure and ability partials."""
    stream = read_stream(spark, answers_path, "answer_log", max_files_per_trigger)
    names = irt.loglik_names()

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, _p(out_dir, "seen_answers"), ["answer_id"], "event_time",
                         batch_id)
        status = an.answer_status(item_bank, test_sessions, fresh).persist()
        append_batch(status.where(F.col("status") == an.STATUS_OK), _p(out_dir, "clean"),
                     batch_id)
        append_batch(status.where(F.col("status") != an.STATUS_OK),
                     _p(out_dir, "quarantine"), batch_id)
        status.unpersist()
        counted = an.counted_answers(item_bank, test_sessions, fresh).select(
            *an.SESSION_KEYS, "item_id", "response", "a", "b", "c").persist()
        _exposure(out_dir).add(counted.groupBy("item_id").agg(F.count(F.lit(1)).alias("exposure")), batch_id)
        sums = ab.with_loglik(counted).groupBy(*an.SESSION_KEYS).agg(
            F.count(F.lit(1)).alias("n_answers"), *[F.sum(n).alias(n) for n in names])
        _ability(out_dir).add(sums, batch_id)
        counted.unpersist()
        fresh.unpersist()

    run_available(stream, handle, _p(out_dir, "_checkpoint"))


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    clean = spark.read.parquet(_p(out_dir, "clean")).drop("batch_id")
    quarantine = spark.read.parquet(_p(out_dir, "quarantine")).drop("batch_id")
    return clean.unionByName(quarantine)


def _exposure(out_dir: str) -> RunningTable:
    return _sums(_p(out_dir, "exposure"), ["item_id"], ["exposure"])


def _ability(out_dir: str) -> RunningTable:
    return _sums(_p(out_dir, "ability"), an.SESSION_KEYS, ["n_answers", *irt.loglik_names()])


def read_exposure(spark: SparkSession, out_dir: str) -> DataFrame:
    return _exposure(out_dir).current(spark)


def read_ability(spark: SparkSession, out_dir: str, sem_method: str = "prior_grid") -> DataFrame:
    names = irt.loglik_names()
    sums = _ability(out_dir).current(spark)
    return irt.with_eap(sums, names, "n_answers", [*an.SESSION_KEYS, "n_answers"], sem_method)


# -------------------------------------------------------------------- quiz


def quiz_job(spark: SparkSession, submissions_path: str, questions: DataFrame, out_dir: str,
             max_files_per_trigger: int | None = None) -> None:
    """Per batch of new submissions: grade and append to the progress log."""
    stream = read_stream(spark, submissions_path, "quiz_submissions", max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = new_rows(batch, _p(out_dir, "seen_submissions"), ["submission_id"],
                         "submitted_at", batch_id)
        graded = qz.grade_submissions(questions, fresh).persist()
        append_batch(graded, _p(out_dir, "graded"), batch_id)
        append_batch(graded.select(*files.PROGRESS_COLUMNS, "submission_id", "student_id"),
                     _p(out_dir, "progress_log"), batch_id, fmt="csv", header=True)
        graded.unpersist()
        fresh.unpersist()

    run_available(stream, handle, _p(out_dir, "_checkpoint"))


def read_graded(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(_p(out_dir, "graded")).drop("batch_id")
