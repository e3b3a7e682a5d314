"""Quiz grading and quiz analytics.

Grading is a join of submissions with the question bank (a dimension table,
broadcast by Catalyst when small) and a ``when`` chain; the summaries are
plain partial+final aggregates of the graded rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRADED_COLUMNS = ["submission_id", "student_id", "question_id", "question", "selected_answer",
                  "correct_answer", "result", "topic", "difficulty", "explanation", "formula"]


def selected_letter() -> F.Column:
    """First of A, B, C whose option text equals the answer exactly, otherwise D."""
    answer = F.col("answer")
    return (F.when(answer == F.col("option_a"), F.lit("A"))
            .when(answer == F.col("option_b"), F.lit("B"))
            .when(answer == F.col("option_c"), F.lit("C"))
            .otherwise(F.lit("D")))


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """Once per submission_id; rows sharing an id are identical copies."""
    return submissions.dropDuplicates(["submission_id"])


def grade_submissions(questions: DataFrame, submissions: DataFrame) -> DataFrame:
    """Every distinct submission of a known question, graded."""
    graded = distinct_submissions(submissions).join(questions, "question_id", "inner")
    letter = selected_letter()
    return graded.select(
        "submission_id", "student_id", "question_id", "question",
        letter.alias("selected_answer"), "correct_answer",
        F.when(letter == F.col("correct_answer"), F.lit("Correct")).otherwise(F.lit("Wrong"))
        .alias("result"), "topic", "difficulty", "explanation", "formula")


def unknown_question_submissions(questions: DataFrame, submissions: DataFrame) -> DataFrame:
    return distinct_submissions(submissions).join(questions.select("question_id"),
                                                  "question_id", "left_anti")


def _counts(graded: DataFrame, keys: list[str], extra=()) -> DataFrame:
    correct = F.col("result") == "Correct"
    return graded.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_answered"), F.count_if(correct).alias("n_correct"),
        *extra).withColumn("accuracy", F.col("n_correct") / F.col("n_answered"))


def quiz_scores(graded: DataFrame) -> DataFrame:
    return _counts(graded, ["student_id"]).select("student_id", "n_answered", "n_correct",
                                                  "accuracy")


def quiz_topic_accuracy(graded: DataFrame) -> DataFrame:
    out = _counts(graded, ["topic", "difficulty"],
                  [F.count_distinct("student_id").alias("n_learners")])
    return out.select("topic", "difficulty", "n_answered", "n_correct", "accuracy", "n_learners")


def quiz_question_stats(graded: DataFrame) -> DataFrame:
    letter = F.col("selected_answer")
    out = _counts(graded, ["question_id"],
                  [F.count_if(letter == lv).alias(f"n_{lv.lower()}") for lv in "ABCD"])
    return out.select("question_id", "n_answered", "n_correct", "accuracy",
                      "n_a", "n_b", "n_c", "n_d")


def revision_list(questions: DataFrame, graded: DataFrame) -> DataFrame:
    """The questions that each learner last answered wrongly, with what is needed to study them."""
    wrong = F.col("result") == "Wrong"
    last = graded.groupBy("student_id", "question_id").agg(
        F.max_by(F.struct("result", "selected_answer"), "submission_id").alias("_last"),
        F.count("*").alias("n_attempts"), F.count_if(wrong).alias("n_wrong")).where("_last.result = 'Wrong'")
    # Texts are looked up once for each row that is left, instead of being shuffled with every attempt.
    return last.join(questions, "question_id").select(
        "student_id", "question_id", "topic", "difficulty", "question", "_last.selected_answer", "correct_answer", "explanation", "formula",
        "n_attempts", "n_wrong")
