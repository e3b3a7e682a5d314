"""Skill recommendation jobs over the skill profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens.operators import recommend as rc
from learnlens.sources.tables import read_table


def recommend_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.recommend_skills(read_table(spark, data_dir, "skill_profiles"))


def approx_recommend_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.approx_recommend_skills(read_table(spark, data_dir, "skill_profiles"))


def run_recommendations(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the recommendations as a table and return it read back."""
    path = f"{out_dir.rstrip('/')}/recommendations"
    recommend_skills(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_KEPT = """
kept AS (
  SELECT * FROM skill_profiles
  WHERE student_index IS NOT NULL AND next_skill IS NOT NULL
    AND python IS NOT NULL AND NOT isnan(python) AND ml IS NOT NULL AND NOT isnan(ml)
    AND dl IS NOT NULL AND NOT isnan(dl) AND score IS NOT NULL AND NOT isnan(score)
    AND time_spent IS NOT NULL AND NOT isnan(time_spent)
)"""

# Brute force over every ordered pair: the definition the grid search must equal.
RECOMMEND_SKILLS_SQL = "WITH " + _KEPT + """,
pairs AS (
  SELECT a.student_index, b.student_index AS other_index, b.next_skill AS skill,
         CASE WHEN sqrt(a.python*a.python + a.ml*a.ml + a.dl*a.dl + a.score*a.score
                        + a.time_spent*a.time_spent) = 0
                OR sqrt(b.python*b.python + b.ml*b.ml + b.dl*b.dl + b.score*b.score
                        + b.time_spent*b.time_spent) = 0 THEN 0.0
              ELSE (a.python*b.python + a.ml*b.ml + a.dl*b.dl + a.score*b.score
                    + a.time_spent*b.time_spent)
                   / (sqrt(a.python*a.python + a.ml*a.ml + a.dl*a.dl + a.score*a.score
                           + a.time_spent*a.time_spent)
                      * sqrt(b.python*b.python + b.ml*b.ml + b.dl*b.dl + b.score*b.score
                             + b.time_spent*b.time_spent)) END AS cosine
  FROM kept a CROSS JOIN kept b
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_index
                               ORDER BY round(cosine, 12) DESC, other_index) AS r
  FROM pairs
)
SELECT student_index, (r - 1)::INTEGER AS rank, other_index, skill,
       round(100 * cosine, 2) AS confidence
FROM ranked WHERE r BETWEEN 2 AND 4"""


def learner_similarity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of each requested pair of learners; repeated requests give one row."""
    requests = read_table(spark, data_dir, "similarity_requests").select("student_index", "other_index").distinct()
    return rc.learner_similarity(read_table(spark, data_dir, "skill_profiles"), requests)


_NORM = "sqrt({0}.python*{0}.python + {0}.ml*{0}.ml + {0}.dl*{0}.dl + {0}.score*{0}.score + {0}.time_spent*{0}.time_spent)"

LEARNER_SIMILARITY_PAIRS_SQL = "WITH " + _KEPT + f""",
r AS (SELECT DISTINCT student_index, other_index FROM similarity_requests)
SELECT r.student_index, r.other_index,
       CASE WHEN {_NORM.format('a')} = 0 OR {_NORM.format('b')} = 0 THEN 0.0 ELSE
         (a.python*b.python + a.ml*b.ml + a.dl*b.dl + a.score*b.score + a.time_spent*b.time_spent)
         / ({_NORM.format('a')} * {_NORM.format('b')}) END AS cosine
FROM r JOIN kept a ON a.student_index = r.student_index JOIN kept b ON b.student_index = r.other_index"""
