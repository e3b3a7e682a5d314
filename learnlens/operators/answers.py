"""Answer-log resolution: dedup by answer id, session and item lookup, exposure.

The answer log is the largest fact table. Everything downstream of it is keyed
by session, so the log is hash-partitioned by (student_id, assessment_id) once;
deduplication, the session semi-join and the per-session windows and
aggregates of later stages reuse that partitioning instead of shuffling again.
Item-keyed running counts are computed over blocks of answer ids so a hot item
(a linking item may carry a large share of all answers) is spread over many
tasks rather than one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_KEYS = ["student_id", "assessment_id"]
# Answer columns that ability and exposure need.
COUNTING_COLUMNS = ["answer_id", "student_id", "assessment_id", "item_id", "response"]
# Answer ids per block for item-keyed running counts (splits hot items).
ANSWER_BLOCK = 1 << 16
# Answers that one task holds at most (some hundred MB of sorted or hashed rows).
ANSWERS_PER_TASK = 250_000
# Largest item bank that is sent to every task (some tens of MB).
BROADCAST_ITEMS = 500_000

STATUS_OK = "ok"
STATUS_UNKNOWN_SESSION = "unknown_session"
STATUS_UNKNOWN_ITEM = "unknown_item"
STATUS_BAD_RESPONSE = "bad_response"


def distinct_sessions(test_sessions: DataFrame) -> DataFrame:
    """One row per (student_id, assessment_id); repeated roster rows are copies."""
    return test_sessions.dropDuplicates(SESSION_KEYS)


def session_keys(test_sessions: DataFrame) -> DataFrame:
    return test_sessions.select(*SESSION_KEYS).distinct()


def dealt_answers(answers: DataFrame, n_answers: int, *keys: str) -> DataFrame:
    """Partition rows by ``keys``, so that a task holds about ANSWERS_PER_TASK of the log's answers at most.

    The number is fixed for all but small logs, as adaptive execution would else merge
    partitions until there are no more than cores, however long the log is.
    """
    parts = -(-n_answers // ANSWERS_PER_TASK)
    if parts <= 1:
        return answers.repartition(*keys)
    return answers.repartition(max(parts, answers.sparkSession.sparkContext.defaultParallelism), *keys)


def of_sessions(answers: DataFrame, test_sessions: DataFrame) -> DataFrame:
    """Answers of known sessions. A task holds its sessions' keys only, and answers pass by them unsorted."""
    return answers.join(session_keys(test_sessions).hint("shuffle_hash"), SESSION_KEYS, "left_semi")


def with_items(answers: DataFrame, items: DataFrame, how: str = "inner") -> DataFrame:
    """Join the fields of each answer's item. A task holds items only, so that a very common one needs no more memory."""
    return answers.join(F.broadcast(items) if items.count() <= BROADCAST_ITEMS else items.hint("shuffle_hash"), "item_id", how)


def distinct_answers(answer_log: DataFrame, by_session: bool = True,
                     columns: list[str] | None = None) -> DataFrame:
    """Each answer once.

    Rows that share an answer_id are identical copies. With ``by_session`` the
    log is hash-partitioned by session and deduplicated on (session,
    answer_id), which is the same thing and keeps the session partitioning for
    the session-keyed windows that follow. Without it the dedup is keyed by
    answer_id alone, which spreads even a very busy session evenly; later
    session joins and aggregates let its answers pass without holding them.
    """
    # Copies are whole-row identical, so a distinct over the row is the dedup by
    # answer_id; it plans as a hash aggregate keyed by the row. It comes after the shuffle
    # only: hardly any row repeats, so a task would hash all rows of its file split for nothing.
    n_answers = answer_log.count()
    if by_session:
        return dealt_answers(answer_log, n_answers, *SESSION_KEYS).distinct()
    return dealt_answers(answer_log.select(*(columns or COUNTING_COLUMNS)), n_answers, "answer_id").distinct()


def item_params(item_bank: DataFrame) -> DataFrame:
    return item_bank.select("item_id", "competency_id", "difficulty_band", "bloom_level",
                            "a", "b", "c", "exposure_cap", "pool_pos")


def counted_answers(item_bank: DataFrame, test_sessions: DataFrame,
                    answer_log: DataFrame, by_session: bool = True) -> DataFrame:
    """Answers that count toward ability and exposure.

    Once per answer_id, of a known session, with an item_id equal to an item
    bank id (exact text). Carries the item's parameters and metadata, renamed
    ``item_competency_id`` to keep it apart from the answer's own competency.
    """
    items = item_params(item_bank).withColumnRenamed("competency_id", "item_competency_id")
    answers = with_items(distinct_answers(answer_log, by_session), items)
    # Sessions come last, so that aggregates by session need no further shuffle and hold their task's sessions only.
    return of_sessions(dealt_answers(answers, answer_log.count(), *SESSION_KEYS), test_sessions)


def resolve_answers(item_bank: DataFrame, test_sessions: DataFrame,
                    answer_log: DataFrame) -> DataFrame:
    """Every distinct answer with its session competency, item fields and error text."""
    sessions = distinct_sessions(test_sessions).select(
        *SESSION_KEYS, F.col("competency_id").alias("session_competency_id"),
        F.lit(True).alias("_known_session"))
    items = item_bank.select("item_id", "difficulty_band", "bloom_level", "a", "b", "c",
                             F.lit(True).alias("_known_item"))
    joined = (distinct_answers(answer_log)
              .join(sessions, SESSION_KEYS, "left")
              .join(items, "item_id", "left"))
    error = (F.when(F.col("_known_session").isNull(), F.lit("Session not found"))
             .when(F.col("_known_item").isNull(),
                   F.concat(F.lit("Item "), F.coalesce(F.col("item_id"), F.lit("None")),
                            F.lit(" not found"))))
    return joined.select(
        "answer_id", "student_id", "assessment_id", "item_id", "response",
        "session_competency_id", "difficulty_band", "bloom_level", "a", "b", "c",
        error.alias("error"))


def answer_status(item_bank: DataFrame, test_sessions: DataFrame,
                  answer_log: DataFrame) -> DataFrame:
    """Ingest validation: every distinct answer with all its columns and a status."""
    sessions = session_keys(test_sessions).withColumn("_known_session", F.lit(True))
    items = item_bank.select("item_id").distinct().withColumn("_known_item", F.lit(True))
    joined = (distinct_answers(answer_log)
              .join(sessions, SESSION_KEYS, "left")
              .join(items, "item_id", "left"))
    status = (F.when(F.col("_known_session").isNull(), F.lit(STATUS_UNKNOWN_SESSION))
              .when(F.col("_known_item").isNull(), F.lit(STATUS_UNKNOWN_ITEM))
              .when(F.col("response").isNull() | ~F.col("response").isin(0, 1),
                    F.lit(STATUS_BAD_RESPONSE))
              .otherwise(F.lit(STATUS_OK)))
    return joined.select("answer_id", "student_id", "assessment_id", "item_id", "response",
                         "seq", "competency_id", "event_time", status.alias("status"))


def exposure_counts(item_bank: DataFrame, test_sessions: DataFrame,
                    answer_log: DataFrame) -> DataFrame:
    """Counted answers per item across all sessions; 0 for unused items."""
    used = (counted_answers(item_bank, test_sessions, answer_log, by_session=False)
            .groupBy("item_id").agg(F.count(F.lit(1)).alias("exposure")))
    return (item_bank.select("item_id", "exposure_cap")
            .join(used, "item_id", "left")
            .select("item_id", F.coalesce("exposure", F.lit(0)).cast("long").alias("exposure"),
                    "exposure_cap"))


def running_count_by_block(events: DataFrame, key: str, order: str = "answer_id",
                           block: int = ANSWER_BLOCK, name: str = "running", n_events: int = 0) -> DataFrame:
    """Running count of rows per ``key`` in ``order``, counting the current row.

    Computed as (rows of the key in earlier blocks) + (rank inside the block),
    so no single task has to hold all rows of a hot key. ``n_events``, about the
    number of rows, sets the number of tasks.
    """
    blk = F.floor(F.col(order) / F.lit(block)).alias("_blk")
    keyed = dealt_answers(events.withColumn("_blk", blk), n_events, key, "_blk")
    carry = (keyed.groupBy(key, "_blk").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_carry", F.coalesce(F.sum("_n").over(
                 Window.partitionBy(key).orderBy("_blk")
                 .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .drop("_n"))
    within = keyed.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(key, "_blk").orderBy(order)))
    return (within.join(carry, [key, "_blk"], "inner")
            .withColumn(name, (F.col("_carry") + F.col("_rank")).cast("long"))
            .drop("_blk", "_carry", "_rank"))


def exposure_asof(item_bank: DataFrame, test_sessions: DataFrame,
                  answer_log: DataFrame, block: int = ANSWER_BLOCK) -> DataFrame:
    """For each counted answer: answers to its item with answer_id <= this one."""
    counted = counted_answers(item_bank, test_sessions, answer_log, by_session=False).select(
        "answer_id", "item_id", "exposure_cap")
    out = running_count_by_block(counted, "item_id", block=block, name="exposure_after", n_events=answer_log.count())
    return out.select("answer_id", "item_id", "exposure_after",
                      (F.col("exposure_after") >= F.col("exposure_cap")).alias("reached_cap"))


def overexposed_items(item_bank: DataFrame, test_sessions: DataFrame,
                      answer_log: DataFrame) -> DataFrame:
    counts = exposure_counts(item_bank, test_sessions, answer_log)
    return (counts.join(item_bank.select("item_id", "competency_id"), "item_id")
            .where(F.col("exposure") >= F.col("exposure_cap"))
            .select("item_id", "competency_id", "exposure", "exposure_cap",
                    (F.col("exposure") - F.col("exposure_cap")).cast("long").alias("over")))


def session_answer_summary(item_bank: DataFrame, test_sessions: DataFrame,
                           answer_log: DataFrame, max_items: int = 30) -> DataFrame:
    """Per roster session: received, counted, unknown-item, repeated-item and past-stop answers."""
    known_items = item_bank.select("item_id").distinct().withColumn("_known", F.lit(True))
    answers = with_items(of_sessions(distinct_answers(answer_log), test_sessions), known_items, "left")
    counted_item = F.when(F.col("_known"), F.col("item_id"))
    per = answers.groupBy(*SESSION_KEYS).agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count(counted_item).alias("n_counted"),
        F.count_distinct(counted_item).alias("_n_distinct"),
        F.min("event_time").alias("first_answer_at"),
        F.max("event_time").alias("last_answer_at"))
    out = session_keys(test_sessions).join(per, SESSION_KEYS, "left")
    n_rec = F.coalesce("n_received", F.lit(0)).cast("long")
    n_cnt = F.coalesce("n_counted", F.lit(0)).cast("long")
    return out.select(
        *SESSION_KEYS, n_rec.alias("n_received"), n_cnt.alias("n_counted"),
        (n_rec - n_cnt).alias("n_unknown_item"),
        (n_cnt - F.coalesce("_n_distinct", F.lit(0))).cast("long").alias("n_repeat_item"),
        F.greatest(n_cnt - F.lit(max_items), F.lit(0)).cast("long").alias("n_after_stop"),
        "first_answer_at", "last_answer_at")


def late_flags(answers: DataFrame, block: int = ANSWER_BLOCK) -> DataFrame:
    """Mark answers whose event_time is before the latest event_time of any smaller answer_id.

    The running maximum over the global answer order is split into blocks of
    answer ids: a small per-block maximum table gives the carry-in, and a window
    inside each block does the rest, so no step needs a single partition.
    """
    keyed = answers.withColumn("_blk", F.floor(F.col("answer_id") / F.lit(block)))
    block_max = (keyed.groupBy("_blk").agg(F.max("event_time").alias("_bmax"))
                 .withColumn("_carry", F.max("_bmax").over(
                     Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)))
                 .drop("_bmax"))
    prev = F.max("event_time").over(Window.partitionBy("_blk").orderBy("answer_id")
                                    .rowsBetween(Window.unboundedPreceding, -1))
    flagged = (keyed.withColumn("_prev", prev)
               .join(block_max, "_blk", "left"))
    latest_before = F.greatest(F.col("_prev"), F.col("_carry"))
    return (flagged.withColumn("is_late", F.coalesce(F.col("event_time") < latest_before,
                                                     F.lit(False)))
            .drop("_blk", "_prev", "_carry"))


def answer_log_quality(item_bank: DataFrame, test_sessions: DataFrame,
                       answer_log: DataFrame, block: int = ANSWER_BLOCK) -> DataFrame:
    """Per status: distinct answers, redelivered copies and late arrivals."""
    rows = answer_log.groupBy("answer_id").agg(F.count(F.lit(1)).alias("_rows"))
    status = answer_status(item_bank, test_sessions, answer_log)
    flagged = late_flags(status.select("answer_id", "event_time", "status"), block)
    return (flagged.join(rows, "answer_id")
            .groupBy("status").agg(
                F.count(F.lit(1)).alias("n_answers"),
                (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("n_redelivered"),
                F.count_if("is_late").alias("n_late")))
