"""Evaluation of scored learner tables and risk reports built on the scores.

Every metric is one aggregation pass of ``count_if`` cells (so empty cells of
the confusion matrix are 0, not missing) followed by arithmetic, and the risk
reports are filters and aggregates over the scored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.functions.ranking import with_global_rank
from learnlens.operators.profiling import FEATURES, ID, LABEL
from learnlens.session import cut_lineage

RISK_THRESHOLD = 0.40
MODERATE_UPPER = 0.55
SWEEP_THRESHOLDS = [0.30, 0.40, 0.50]
LOW_ATTENDANCE = 70.0
LOW_ASSESSMENT = 50.0
METRIC_NAMES = ["accuracy", "precision", "recall", "f1"]


def hours_model(clean: DataFrame) -> DataFrame:
    """Stand-in scores from study hours: a logistic curve around 10 hours."""
    return clean.select(
        ID, F.col(LABEL).alias("actual"), "cohort",
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.col("study_hours") - 10.0) / 3.0)))
        .alias("probability"),
        (F.col("study_hours") > 10).cast("int").alias("predicted"))


def activity_model(clean: DataFrame) -> DataFrame:
    """Stand-in predictions from activity counts (more than 40 predicts completion)."""
    return clean.select(ID, F.col(LABEL).alias("actual"),
                        (F.col("activity_count") > 40).cast("int").alias("predicted"))


def _cells():
    a, p = F.col("actual"), F.col("predicted")
    return [F.count_if((a == 1) & (p == 1)).alias("tp"), F.count_if((a == 0) & (p == 1)).alias("fp"),
            F.count_if((a == 1) & (p == 0)).alias("fn"), F.count_if((a == 0) & (p == 0)).alias("tn")]


def confusion_matrix(scored: DataFrame) -> DataFrame:
    counts = scored.agg(*_cells())
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(name).alias("n"))
                      for a, p, name in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return counts.select(F.inline(cells))


def _ratio(num, den) -> F.Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def _metric_columns() -> list[F.Column]:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return [_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"), precision.alias("precision"),
            recall.alias("recall"), _ratio(2 * precision * recall, precision + recall).alias("f1")]


def binary_metrics(scored: DataFrame) -> DataFrame:
    return scored.agg(*_cells()).select("tp", "fp", "fn", "tn", *_metric_columns())


def classification_report(scored: DataFrame) -> DataFrame:
    c = scored.agg(*_cells())
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    s1, s0, total = tp + fn, tn + fp, tp + fp + fn + tn
    acc = _ratio(tp + tn, total)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.alias("f1"),
                        s.cast("long").alias("support"))
    rows = F.array(
        row("Not Completed", p0, r0, f1_0, s0), row("Completed", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", _ratio(p0 * s0 + p1 * s1, total), _ratio(r0 * s0 + r1 * s1, total),
            _ratio(f1_0 * s0 + f1_1 * s1, total), total))
    return c.select(F.inline(rows))


def compare_models(scored: DataFrame, digits: int = 4) -> DataFrame:
    """One rounded metrics row per ``model`` of a long (model, actual, predicted) table."""
    per = scored.groupBy("model").agg(*_cells())
    return per.select("model", *[F.round(m, digits).alias(name)
                                 for m, name in zip(_metric_columns(), METRIC_NAMES)])


def metrics_long(compared: DataFrame) -> DataFrame:
    return compared.unpivot("model", METRIC_NAMES, "metric", "score")


def at_risk(scored: DataFrame, threshold: float = RISK_THRESHOLD,
            limit: int | None = None) -> DataFrame:
    """Learners below the threshold, lowest probability first (ties by id), ranked."""
    flagged = scored.where(F.col("probability") < F.lit(threshold))
    if limit is not None:
        top = flagged.orderBy("probability", ID).limit(limit)
        rank = F.row_number().over(Window.orderBy("probability", ID))
        return top.select(rank.cast("int").alias("rank"), ID, "probability", "actual")
    ranked = with_global_rank(flagged.select(ID, "probability", "actual"), ["probability", ID])
    return ranked.select("rank", ID, "probability", "actual")


def risk_tiers(scored: DataFrame) -> DataFrame:
    p = F.col("probability")
    tier = (F.when(p < RISK_THRESHOLD, F.lit("High Risk"))
            .when(p <= MODERATE_UPPER, F.lit("Moderate Risk")).otherwise(F.lit("Low Risk")))
    return scored.select(ID, "probability", tier.alias("tier"))


def threshold_sweep(scored: DataFrame, thresholds: list[float] | None = None) -> DataFrame:
    ts = thresholds or SWEEP_THRESHOLDS
    p, a = F.col("probability"), F.col("actual")
    aggs = [F.count(F.lit(1)).alias("_all"), F.count_if(a == 0).alias("_neg")]
    for i, t in enumerate(ts):
        aggs += [F.count_if(p < t).alias(f"_f{i}"), F.count_if((p < t) & (a == 0)).alias(f"_h{i}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(float(t)).alias("threshold"), F.col(f"_f{i}").alias("n_flagged"),
        _ratio(F.col(f"_f{i}"), F.col("_all")).alias("share_flagged"),
        _ratio(F.col(f"_h{i}"), F.col(f"_f{i}")).alias("precision"),
        _ratio(F.col(f"_h{i}"), F.col("_neg")).alias("recall")) for i, t in enumerate(ts)])
    return wide.select(F.inline(rows))


def intervention_alerts(learners: DataFrame) -> DataFrame:
    alerts = F.array(
        F.when(F.col("attendance_percentage") < LOW_ATTENDANCE,
               F.struct(F.lit("low_attendance").alias("alert"),
                        F.col("attendance_percentage").alias("value"))),
        F.when(F.col("assessment_score") < LOW_ASSESSMENT,
               F.struct(F.lit("low_assessment").alias("alert"),
                        F.col("assessment_score").alias("value"))))
    return learners.select(ID, F.inline(F.array_compact(alerts)))


def cohort_risk(scored: DataFrame, threshold: float = RISK_THRESHOLD) -> DataFrame:
    per = scored.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n_learners"),
        F.count_if(F.col("probability") < threshold).alias("n_at_risk"),
        F.avg("probability").alias("mean_probability"))
    return per.select("cohort", "n_learners", "n_at_risk",
                      (F.col("n_at_risk") / F.col("n_learners")).alias("share_at_risk"),
                      "mean_probability")


def intervention_report(learners: DataFrame, model) -> DataFrame:
    """Each learner's probability of completing, tier, place among those at high risk, and alerts.

    ``model`` is a :func:`learnlens.operators.models.completion_pipeline`. Learners without all features have
    no probability, tier or priority; rows that share an id are copies.
    """
    once = learners.dropDuplicates([ID])
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double")) for f in FEATURES])
    scored = model.transform(once).withColumn("probability", F.when(complete, vector_to_array("probability")[1]))
    p = F.col("probability")
    tier = F.when(p < RISK_THRESHOLD, "High Risk").when(p <= MODERATE_UPPER, "Moderate Risk").when(p.isNotNull(), "Low Risk")
    low = lambda c, bound: F.coalesce(F.col(c) < bound, F.lit(False))
    rows = cut_lineage(scored.select(ID, "cohort", "probability", tier.alias("tier"), low("attendance_percentage", LOW_ATTENDANCE).alias("low_attendance"),
                                     low("assessment_score", LOW_ASSESSMENT).alias("low_assessment")))
    high = F.coalesce(F.col("tier") == "High Risk", F.lit(False))
    ranked = with_global_rank(rows.where(high), ["probability", ID], "priority")
    return (ranked.unionByName(rows.where(~high).withColumn("priority", F.lit(None).cast("int")))
            .select(ID, "cohort", "probability", "tier", F.col("priority").cast("long").alias("priority"), "low_attendance", "low_assessment"))
