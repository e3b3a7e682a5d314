"""Item bank operators: calibration from the response log, cold-start parameters,
pool composition and item curves over the ability grid.

Calibration aggregates the response log per item first (partial aggregation on
the map side, so an item with millions of responses costs one partial row per
task) and only then joins the small result to the item bank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.functions import irt

MIN_CALIBRATION_RESPONSES = 30
ITEM_COLUMNS = ["item_id", "competency_id", "sub_competency", "difficulty_band",
                "bloom_level", "item_type", "exposure_cap", "a", "b", "c", "calibrated",
                "response_count", "pool_pos"]

# Cold-start rules per difficulty band: exposure cap and the range of b.
BAND_CAPS = {"Easy": 500, "Medium": 300, "Hard": 200}
BAND_B_RANGE = {"Easy": (-1.5, -0.5), "Medium": (-0.5, 0.5), "Hard": (0.5, 1.5)}
# Range of the cold-start discrimination a.
A_RANGE = (0.8, 1.8)
# Item types answered without guessing get c = 0; all others start at 0.25.
NO_GUESS_TYPES = ["Coding", "Numeric"]
DEFAULT_GUESSING = 0.25


def counted_responses(item_bank: DataFrame, calib_responses: DataFrame) -> DataFrame:
    """Responses to known items (exact id) with a non-null score; repeats all count."""
    return (calib_responses.where(F.col("correct").isNotNull())
            .join(item_bank.select("item_id"), "item_id", "left_semi"))


def item_response_stats(item_bank: DataFrame, calib_responses: DataFrame) -> DataFrame:
    """Responses, correct responses and mean score per known item that has responses."""
    return counted_responses(item_bank, calib_responses).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("correct") == 1).alias("n_correct"),
        F.avg("correct").alias("share_correct"))


def calibrate_items(item_bank: DataFrame, calib_responses: DataFrame,
                    min_responses: int = MIN_CALIBRATION_RESPONSES) -> DataFrame:
    """Whole item bank with difficulty re-estimated where there are enough responses.

    Items without counted responses keep every value. Otherwise response_count
    becomes the number of counted responses; with at least ``min_responses``,
    a > 0 and c < 1, b is the inverse of the 3PL curve at theta 0 for the
    observed share correct (clamped), rounded to 3 decimals, and the item is
    marked calibrated. a, c and the other columns never change.
    """
    stats = item_response_stats(item_bank, calib_responses)
    joined = item_bank.join(stats, "item_id", "left")
    a, c = F.col("a"), F.col("c")
    share = F.col("share_correct")
    p = F.greatest(c + F.lit(0.01), F.least(F.lit(0.99), share))
    z = F.least(F.lit(0.99), F.greatest(F.lit(0.01), (p - c) / (F.lit(1.0) - c)))
    new_b = F.round(F.least(F.lit(3.0), F.greatest(
        F.lit(-3.0), -F.log(z / (F.lit(1.0) - z)) / (F.lit(irt.D) * a))), 3)
    refit = ((F.col("n_responses") >= min_responses) & (a > 0) & (c < 1))
    refit = F.coalesce(refit, F.lit(False))
    return joined.select(
        "item_id", "competency_id", "sub_competency", "difficulty_band", "bloom_level",
        "item_type", "exposure_cap", "a",
        F.when(refit, new_b + F.lit(0.0)).otherwise(F.col("b")).alias("b"),
        "c",
        F.when(refit, F.lit(True)).otherwise(F.col("calibrated")).alias("calibrated"),
        F.coalesce(F.col("n_responses"), F.col("response_count")).cast("long")
        .alias("response_count"),
        "pool_pos")


def calibration_changes(item_bank: DataFrame, calibrated: DataFrame) -> DataFrame:
    """Items whose b, calibrated flag or response count a calibration run changes."""
    old = item_bank.select("item_id", F.col("b").alias("old_b"),
                           F.col("calibrated").alias("old_calibrated"),
                           F.col("response_count").alias("old_response_count"))
    new = calibrated.select("item_id", F.col("b").alias("new_b"),
                            F.col("calibrated").alias("new_calibrated"),
                            F.col("response_count").alias("new_response_count"))
    both = old.join(new, "item_id")
    changed = ((F.col("old_b") + F.lit(0.0)) != (F.col("new_b") + F.lit(0.0))) | \
        (F.col("old_calibrated") != F.col("new_calibrated")) | \
        (F.col("old_response_count") != F.col("new_response_count"))
    return both.where(changed).select(
        "item_id", "old_b", "new_b", (F.col("new_b") - F.col("old_b")).alias("delta_b"),
        "old_calibrated", "new_calibrated", "old_response_count", "new_response_count")


def _uniform(seed: int, salt: str) -> F.Column:
    """A uniform draw in [0, 1) that depends only on (seed, salt, item_id)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), F.col("item_id"))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def cold_start_items(items: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Starting a, b, c and exposure cap for authored items, from band and type.

    Returns ``(accepted, rejected)``. Items with a band other than exactly
    Easy, Medium or Hard are rejected. Draws are hash-derived from the seed and
    item_id, so they do not depend on row order or partitioning.
    """
    band = F.col("difficulty_band")
    known = band.isin(*BAND_CAPS)
    cap = None
    b_lo = None
    for name, value in BAND_CAPS.items():
        cap = F.when(band == name, F.lit(value)) if cap is None else cap.when(band == name, value)
        lo = BAND_B_RANGE[name][0]
        b_lo = F.when(band == name, F.lit(lo)) if b_lo is None else b_lo.when(band == name, lo)
    a = F.round(F.lit(A_RANGE[0]) + F.lit(A_RANGE[1] - A_RANGE[0]) * _uniform(seed, "a"), 3)
    b = F.round(b_lo + _uniform(seed, "b"), 3)
    c = F.when(F.col("item_type").isin(*NO_GUESS_TYPES), F.lit(0.0)).otherwise(
        F.lit(DEFAULT_GUESSING))
    base = items.select("item_id", "difficulty_band", "item_type")
    accepted = base.where(F.coalesce(known, F.lit(False))).select(
        "item_id", "difficulty_band", "item_type", a.alias("a"), (b + F.lit(0.0)).alias("b"),
        c.alias("c"), cap.cast("int").alias("exposure_cap"),
        F.lit(False).alias("calibrated"), F.lit(0).cast("long").alias("response_count"))
    rejected = base.where(~F.coalesce(known, F.lit(False))).select(
        "item_id", "difficulty_band", "item_type",
        F.lit("unknown difficulty band").alias("rejection_reason"))
    return accepted, rejected


def pool_composition(item_bank: DataFrame) -> DataFrame:
    band = F.col("difficulty_band")
    return item_bank.groupBy("competency_id").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(band == "Easy").alias("n_easy"),
        F.count_if(band == "Medium").alias("n_medium"),
        F.count_if(band == "Hard").alias("n_hard"))


def calibration_coverage(item_bank: DataFrame) -> DataFrame:
    return item_bank.agg(F.count_if(F.col("calibrated")).alias("n_calibrated"),
                         F.count(F.lit(1)).alias("n_items"))


def _on_grid(item_bank: DataFrame) -> DataFrame:
    return item_bank.select("item_id", "competency_id", "a", "b", "c",
                            F.explode(irt.grid_array()).alias("theta"))


def response_probability(item_bank: DataFrame) -> DataFrame:
    return _on_grid(item_bank).select(
        "item_id", "theta", irt.p_correct("theta", "a", "b", "c").alias("p"))


def item_information(item_bank: DataFrame) -> DataFrame:
    return _on_grid(item_bank).select(
        "item_id", "theta", irt.information("theta", "a", "b", "c").alias("information"))


def test_information(item_bank: DataFrame) -> DataFrame:
    """Summed item information per competency along the grid, with its standard error."""
    per = _on_grid(item_bank).groupBy("competency_id", "theta").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sum(irt.information("theta", "a", "b", "c")).alias("information"))
    se = F.when(F.col("information") > 0, F.lit(1.0) / F.sqrt("information"))
    return per.select("competency_id", "theta", "n_items", "information",
                      se.alias("standard_error"))


def item_fit(item_bank: DataFrame, counted: DataFrame, ability: DataFrame) -> DataFrame:
    """How well each item's stored parameters explain its counted answers at their sessions' final abilities.

    ``z`` compares the number of right answers with the expected one, in standard deviations. A large positive value
    hints at a leaked item, a large negative one at a broken or badly calibrated one. Items without answers have null shares.
    """
    answers = counted.join(ability.select("student_id", "assessment_id", "theta"), ["student_id", "assessment_id"])
    right = F.when(F.col("response") == 1, 1.0).otherwise(0.0)
    fit = (answers.select("item_id", right.alias("_x"), irt.p_correct("theta", "a", "b", "c").alias("_p"))
           .groupBy("item_id").agg(F.count("*").alias("n_answers"), F.avg("_x").alias("share_correct"), F.avg("_p").alias("expected_share"),
                                   F.sum(F.col("_x") - F.col("_p")).alias("_over"), F.sum(F.col("_p") * (1 - F.col("_p"))).alias("_var")))
    return item_bank.select("item_id").join(fit, "item_id", "left").select(
        "item_id", F.coalesce("n_answers", F.lit(0)).cast("long").alias("n_answers"), "share_correct", "expected_share",
        F.when(F.col("_var") > 0, F.col("_over") / F.sqrt("_var")).alias("z"))
