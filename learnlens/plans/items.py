"""Item bank jobs: calibration, cold start, composition and item curves.

Each function takes ``(spark, data_dir)`` and returns a DataFrame;
:func:`run_calibration` is the whole publishing job that also writes the new
bank version and its JSON export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens import sql_common as S
from learnlens.operators import ability as ab
from learnlens.operators import items as it
from learnlens.session import path_exists
from learnlens.sources import files
from learnlens.sources.tables import read_table


def _bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "item_bank")


def item_response_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.item_response_stats(_bank(spark, data_dir),
                                  read_table(spark, data_dir, "calib_responses"))


def calibrate_item_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.calibrate_items(_bank(spark, data_dir), read_table(spark, data_dir, "calib_responses"))


def calibration_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    bank = _bank(spark, data_dir)
    return it.calibration_changes(bank, it.calibrate_items(
        bank, read_table(spark, data_dir, "calib_responses")))


def run_calibration(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> DataFrame:
    """Calibrate and publish: write the bank as ``items/version=<v>`` and a JSON export.

    A version that is already published stays as it is. Returns the written bank
    read back from storage.
    """
    out = out_dir.rstrip("/")
    target, export = f"{out}/items/version={version}", f"{out}/item_pool_json/version={version}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        calibrate_item_bank(spark, data_dir).write.parquet(target)
    written = spark.read.parquet(target)
    if not path_exists(spark, f"{export}/_SUCCESS"):
        files.write_item_pool_json(written, export)
    return written


def cold_start_items(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted, _ = it.cold_start_items(_bank(spark, data_dir), seed=42)
    return accepted


def cold_start_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authored items left out of cold start because their band is not Easy, Medium or Hard."""
    _, rejected = it.cold_start_items(_bank(spark, data_dir), seed=42)
    return rejected


def pool_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.pool_composition(_bank(spark, data_dir))


def calibration_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.calibration_coverage(_bank(spark, data_dir))


def response_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.response_probability(_bank(spark, data_dir))


def item_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.item_information(_bank(spark, data_dir))


def test_information(spark: SparkSession, data_dir: str) -> DataFrame:
    return it.test_information(_bank(spark, data_dir))


def scale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return ab.scale_scores(_bank(spark, data_dir))


_COUNTED_RESPONSES = """
counted_r AS (
  SELECT r.* FROM calib_responses r
  WHERE r.correct IS NOT NULL AND r.item_id IN (SELECT item_id FROM item_bank)
),
stats AS (
  SELECT item_id, count(*)::BIGINT AS n_responses, count_if(correct = 1)::BIGINT AS n_correct,
         avg(correct) AS share_correct
  FROM counted_r GROUP BY item_id
)"""

ITEM_RESPONSE_STATS_SQL = "WITH " + _COUNTED_RESPONSES + "\nSELECT * FROM stats"

_CALIBRATED = _COUNTED_RESPONSES + """,
calibrated AS (
  SELECT i.item_id, i.competency_id, i.sub_competency, i.difficulty_band, i.bloom_level,
         i.item_type, i.exposure_cap, i.a,
         CASE WHEN s.n_responses >= 30 AND i.a > 0 AND i.c < 1 THEN
           round(least(3.0, greatest(-3.0,
             -ln(z / (1 - z)) / (1.702::DOUBLE * i.a))), 3) + 0.0
         ELSE i.b END AS b,
         i.c,
         CASE WHEN s.n_responses >= 30 AND i.a > 0 AND i.c < 1 THEN true ELSE i.calibrated END
           AS calibrated,
         coalesce(s.n_responses, i.response_count)::BIGINT AS response_count, i.pool_pos
  FROM item_bank i LEFT JOIN stats s USING (item_id)
  LEFT JOIN LATERAL (
    SELECT least(0.99, greatest(0.01,
             (greatest(i.c + 0.01, least(0.99, s.share_correct)) - i.c) / (1 - i.c))) AS z
  ) zz ON true
)"""

CALIBRATE_ITEM_BANK_SQL = "WITH " + _CALIBRATED + "\nSELECT * FROM calibrated"
# Common table expressions ending in ``calibrated``, the recalibrated bank.
CALIBRATED_BANK_CTE = _CALIBRATED

CALIBRATION_CHANGES_SQL = "WITH " + _CALIBRATED + """
SELECT i.item_id, i.b AS old_b, n.b AS new_b, n.b - i.b AS delta_b,
       i.calibrated AS old_calibrated, n.calibrated AS new_calibrated,
       i.response_count AS old_response_count, n.response_count AS new_response_count
FROM item_bank i JOIN calibrated n USING (item_id)
WHERE (i.b + 0.0) <> (n.b + 0.0) OR i.calibrated <> n.calibrated
   OR i.response_count <> n.response_count"""

POOL_COMPOSITION_SQL = """
SELECT competency_id, count(*)::BIGINT AS n_items,
       count_if(difficulty_band = 'Easy')::BIGINT AS n_easy,
       count_if(difficulty_band = 'Medium')::BIGINT AS n_medium,
       count_if(difficulty_band = 'Hard')::BIGINT AS n_hard
FROM item_bank GROUP BY competency_id"""

CALIBRATION_COVERAGE_SQL = """
SELECT count_if(calibrated)::BIGINT AS n_calibrated, count(*)::BIGINT AS n_items FROM item_bank"""

RESPONSE_PROBABILITY_SQL = f"WITH {S.GRID}" + f"""
SELECT i.item_id, g.t AS theta, {S.p3pl('g.t', 'i.a', 'i.b', 'i.c')} AS p
FROM item_bank i CROSS JOIN grid g"""

ITEM_INFORMATION_SQL = f"WITH {S.GRID}" + f"""
SELECT i.item_id, g.t AS theta, {S.information('g.t', 'i.a', 'i.b', 'i.c')} AS information
FROM item_bank i CROSS JOIN grid g"""

TEST_INFORMATION_SQL = f"WITH {S.GRID}" + f"""
, per AS (
  SELECT i.competency_id, g.t AS theta, count(*)::BIGINT AS n_items,
         sum({S.information('g.t', 'i.a', 'i.b', 'i.c')}) AS information
  FROM item_bank i CROSS JOIN grid g GROUP BY ALL
)
SELECT competency_id, theta, n_items, information,
       CASE WHEN information > 0 THEN 1 / sqrt(information) END AS standard_error
FROM per"""

SCALE_SCORES_SQL = f"""
SELECT item_id, b AS theta, {S.scaled_score('b')} AS scaled_score,
       {S.percentile('b')} AS percentile, {S.band(S.scaled_score('b'))} AS performance_band
FROM item_bank"""

COLD_START_REJECTIONS_SQL = """
SELECT item_id, difficulty_band, item_type, 'unknown difficulty band' AS rejection_reason
FROM item_bank
WHERE difficulty_band IS NULL OR difficulty_band NOT IN ('Easy', 'Medium', 'Hard')"""
