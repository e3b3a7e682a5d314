"""Proctoring: rule-based signals per webcam frame and identity checks on face embeddings.

Frame rules are native column expressions building an array of signal
structs, so the per-frame analysis runs inside whole-stage codegen with no
Python. Identity checks pair each live capture with the student's latest
registration through an equi-join on student_id and score the cosine with
higher-order array functions.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlens.functions import text, vectors

# Rule thresholds (all strict): head yaw and pitch in degrees, gaze deviation 0-1.
YAW_LIMIT = 30.0
PITCH_LIMIT = 25.0
GAZE_LIMIT = 0.7
IDENTITY_THRESHOLD = 0.85

SIGNAL_TYPE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("face_count", T.IntegerType()),
    T.StructField("yaw", T.DoubleType()),
    T.StructField("pitch", T.DoubleType()),
    T.StructField("deviation", T.DoubleType()),
    T.StructField("frame_id", T.LongType()),
    T.StructField("timestamp_ms", T.LongType()),
])


def _signal(kind: str, severity: str, face_count=None, yaw=None, pitch=None, deviation=None):
    def typed(value, dtype):
        return (value if value is not None else F.lit(None)).cast(dtype)
    return F.struct(
        F.lit(kind).alias("type"), F.lit(severity).alias("severity"),
        typed(face_count, "int").alias("face_count"), typed(yaw, "double").alias("yaw"),
        typed(pitch, "double").alias("pitch"), typed(deviation, "double").alias("deviation"),
        F.col("frame_id").cast("long").alias("frame_id"),
        F.col("timestamp_ms").cast("long").alias("timestamp_ms"))


def signals_column() -> F.Column:
    """The 0-3 signals of a frame, in rule order; rules with a null measurement don't fire."""
    faces = F.col("faces_detected")
    yaw, pitch, gaze = F.col("head_pose_yaw"), F.col("head_pose_pitch"), F.col("gaze_deviation")
    face_rule = (F.when(faces == 0, _signal("NO_FACE_DETECTED", "HIGH"))
                 .when(faces > 1, _signal("MULTIPLE_FACE_DETECTED", "HIGH", face_count=faces)))
    head_rule = F.when((F.abs(yaw) > YAW_LIMIT) | (F.abs(pitch) > PITCH_LIMIT),
                       _signal("SUSPICIOUS_HEAD_MOVEMENT", "MEDIUM", yaw=yaw, pitch=pitch))
    gaze_rule = F.when(gaze > GAZE_LIMIT, _signal("GAZE_AWAY", "LOW", deviation=gaze))
    return F.array_compact(F.array(face_rule, head_rule, gaze_rule))


def distinct_frames(frames: DataFrame) -> DataFrame:
    """One row per (session_id, frame_id); repeated deliveries are identical copies."""
    return frames.dropDuplicates(["session_id", "frame_id"])


def analyze_frames(frames: DataFrame) -> DataFrame:
    signals = signals_column()
    return distinct_frames(frames).select(
        "session_id", "frame_id", "timestamp_ms", "faces_detected", "face_confidence",
        signals.alias("signals"), (F.size(signals) == 0).alias("clean_frame"))


def frame_signals(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("session_id", F.posexplode("signals").alias("position", "s")).select(
        "session_id", F.col("s.frame_id").alias("frame_id"), "position",
        F.col("s.timestamp_ms").alias("timestamp_ms"), F.col("s.type").alias("type"),
        F.col("s.severity").alias("severity"), F.col("s.face_count").alias("face_count"),
        F.col("s.yaw").alias("yaw"), F.col("s.pitch").alias("pitch"),
        F.col("s.deviation").alias("deviation"))


def proctoring_summary(analyzed: DataFrame) -> DataFrame:
    return analyzed.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if("clean_frame").alias("n_clean"),
        F.count_if(~F.col("clean_frame")).alias("n_flagged"),
        F.sum(F.size("signals")).cast("long").alias("n_signals"))


def first_signals(signals: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` signals per session by (frame_id, position).

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so even a very busy session sends at most k rows per task.
    """
    rank = F.row_number().over(Window.partitionBy("session_id").orderBy("frame_id", "position"))
    return (signals.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("session_id", F.col("rank").cast("int").alias("rank"), "frame_id",
                    "position", "timestamp_ms", "type", "severity"))


def latest_registrations(captures: DataFrame) -> DataFrame:
    """Each student's latest registration (ties: larger capture_id)."""
    reg = captures.where(F.col("source") == "registration")
    return reg.groupBy("student_id").agg(
        F.max_by(F.struct(F.col("capture_id").alias("id"), F.col("embedding").alias("emb")),
                 F.struct("captured_at", "capture_id")).alias("_reg")
    ).select("student_id", F.col("_reg.id").alias("registered_capture_id"),
             F.col("_reg.emb").alias("registered_embedding"))


def verify_identity(captures: DataFrame, threshold: float = IDENTITY_THRESHOLD) -> DataFrame:
    """Every live capture of a registered student, scored against the registration."""
    live = captures.where(F.col("source") == "live_capture").select(
        "capture_id", "student_id", "captured_at", F.col("embedding").alias("live_embedding"))
    pairs = live.join(latest_registrations(captures), "student_id")
    cos = vectors.cosine(F.col("registered_embedding"), F.col("live_embedding"))
    scored = pairs.withColumn("_cos", cos)
    c = F.col("_cos")
    verified = F.coalesce(~F.isnan(c) & (c >= F.lit(threshold)), F.lit(False))
    pct = F.round(c * F.lit(100.0), 2)
    reason = F.concat(F.lit("Face match confidence "), text.shortest_decimal(pct),
                      F.lit("% — "),
                      F.when(verified, F.lit("above")).otherwise(F.lit("below")),
                      F.lit(f" threshold {threshold * 100:.1f}%"))
    return scored.select(
        "capture_id", "student_id", "registered_capture_id", verified.alias("identity_verified"),
        F.round(c, 4).alias("similarity_score"), pct.alias("confidence_pct"),
        F.lit(threshold).alias("threshold"),
        F.when(verified, F.lit("ALLOW_SESSION")).otherwise(F.lit("BLOCK_SESSION")).alias("action"),
        reason.alias("reason"), "captured_at")


def latest_identity_action(verdicts: DataFrame) -> DataFrame:
    """Per student: action of the verdict for the latest live capture (ties: larger id)."""
    return verdicts.groupBy("student_id").agg(
        F.max_by("action", F.struct("captured_at", "capture_id")).alias("identity_action"))


def _has_severity(level: str):
    return lambda s: s["severity"] == F.lit(level)


def proctoring_report(analyzed: DataFrame, verdicts: DataFrame,
                      test_sessions: DataFrame) -> DataFrame:
    """Per proctored session: frame summary, severity counts, roster check and identity."""
    per = analyzed.select("session_id", "clean_frame", "signals").groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.count_if("clean_frame").alias("n_clean"),
        F.count_if(~F.col("clean_frame")).alias("n_flagged"),
        F.sum(F.size("signals")).cast("long").alias("n_signals"),
        *[F.sum(F.size(F.filter("signals", _has_severity(lv))))
          .cast("long").alias(f"n_{lv.lower()}") for lv in ("HIGH", "MEDIUM", "LOW")])
    known = test_sessions.select("session_id").distinct().withColumn("known_session", F.lit(True))
    out = (per.withColumn("student_id", F.substring_index("session_id", "::", 1))
           .join(known, "session_id", "left")
           .join(latest_identity_action(verdicts), "student_id", "left"))
    return out.select("session_id", "student_id",
                      F.coalesce("known_session", F.lit(False)).alias("known_session"),
                      "n_frames", "n_clean", "n_flagged", "n_signals", "n_high", "n_medium",
                      "n_low", "identity_action")


def integrity_review(scores: DataFrame, summary: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Each session's score beside its proctoring counts and the student's identity verdict."""
    keyed = scores.withColumn("session_id", F.concat_ws("::", "student_id", "assessment_id"))
    out = (keyed.join(summary, "session_id", "left")
           .join(latest_identity_action(verdicts), "student_id", "left"))
    n_frames = F.coalesce("n_frames", F.lit(0)).cast("long")
    n_flagged = F.coalesce("n_flagged", F.lit(0)).cast("long")
    return out.select(
        "student_id", "assessment_id", "session_id", "scaled_score", "performance_band",
        n_frames.alias("n_frames"), n_flagged.alias("n_flagged"),
        F.coalesce("n_signals", F.lit(0)).cast("long").alias("n_signals"),
        F.when(n_frames > 0, n_flagged / n_frames).alias("flagged_share"), "identity_action")


#: Share of the pairs right at the threshold that the search for shared faces finds; closer ones are found more surely.
FACE_RECALL = 0.995
#: Signs by which registrations that share a hash are compared first.
SKETCH_BITS = 256


def shared_faces(captures: DataFrame, threshold: float = IDENTITY_THRESHOLD, seed: int = 7) -> DataFrame:
    """Pairs of registrations of different students with a cosine of ``threshold`` or more.

    Each embedding is hashed by the signs of random projections, in as many tables as
    ``FACE_RECALL`` takes. Only registrations that share a whole hash are compared: first by further signs, which
    sorts out chance matches before embeddings are moved, and then exactly. The
    length of a hash grows with the number of registrations, so that chance matches stay few. Embeddings with a missing or NaN element match nothing.
    """
    valid = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    faces = captures.where((F.col("source") == "registration") & valid).select("capture_id", "student_id", "embedding")
    sizes = faces.agg(F.count("*"), F.max(F.size("embedding"))).first()
    bits = max(8, math.ceil(math.log2(sizes[0] + 1)))
    agree = 1 - math.acos(threshold) / math.pi
    tables = math.ceil(math.log(1 - FACE_RECALL) / math.log(1 - agree ** bits))
    width = sizes[1] or 1

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def hashes(embeddings: pa.Array) -> pa.Array:
        directions = np.random.default_rng(seed).normal(size=(width, tables * bits))
        padded = np.zeros((len(embeddings), width))
        for i, e in enumerate(embeddings.to_pylist()):
            padded[i, :len(e)] = e  # a shorter one is compared over its own length
        signs = (padded @ directions > 0).reshape(len(padded), tables, bits)
        codes = signs @ (1 << np.arange(bits)) * tables + np.arange(tables)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(padded) + 1) * tables, pa.int32()), pa.array(codes.ravel(), pa.int64()))

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def sketches(embeddings: pa.Array) -> pa.Array:
        directions = np.random.default_rng(seed + 1).normal(size=(width, SKETCH_BITS))
        padded = np.zeros((len(embeddings), width))
        for i, e in enumerate(embeddings.to_pylist()):
            padded[i, :len(e)] = e
        words = np.packbits(padded @ directions > 0, axis=1).view(np.int64)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(padded) + 1) * words.shape[1], pa.int32()), pa.array(words.ravel(), pa.int64()))

    keyed = faces.select("capture_id", "student_id", F.explode(hashes("embedding")).alias("hash"))
    other = keyed.select(F.col("capture_id").alias("other_capture_id"), F.col("student_id").alias("other_student_id"), "hash")
    pairs = keyed.join(other, "hash").where("capture_id < other_capture_id AND student_id != other_student_id").drop("hash").distinct()
    sketched = faces.select("capture_id", sketches("embedding").alias("_sketch"))
    unlike = sum(F.bit_count(F.col("_sketch")[i].bitwiseXOR(F.col("_other_sketch")[i])) for i in range(SKETCH_BITS // 64))
    # The signs that differ between faces at the threshold, and eight standard deviations more.
    most = SKETCH_BITS * (1 - agree) + 8 * math.sqrt(SKETCH_BITS * agree * (1 - agree))
    pairs = (pairs.join(sketched, "capture_id")
             .join(sketched.select(F.col("capture_id").alias("other_capture_id"), F.col("_sketch").alias("_other_sketch")), "other_capture_id")
             .where(unlike <= most).drop("_sketch", "_other_sketch"))
    score = vectors.cosine(F.col("embedding"), F.col("other_embedding"))
    return (pairs.join(faces.select("capture_id", "embedding"), "capture_id")
            .join(faces.select(F.col("capture_id").alias("other_capture_id"), F.col("embedding").alias("other_embedding")), "other_capture_id")
            .withColumn("_cosine", score).where(F.col("_cosine") >= threshold)
            .select("capture_id", "other_capture_id", "student_id", "other_student_id", F.round("_cosine", 4).alias("similarity_score")))
