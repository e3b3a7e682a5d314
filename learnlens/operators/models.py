"""Completion-prediction models: seeded stratified split, scaling and three MLlib classifiers.

The split ranks learners by a seeded hash inside (class, hash bucket) windows
and adds per-bucket offsets, so no window holds a whole class in one task and
the result does not depend on row order or partitioning. Scaling statistics
and fitted models are model-sized results; everything per learner stays
distributed.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.operators.profiling import FEATURES, ID, LABEL

SPLIT_BUCKETS = 1024
VECTOR = "features"
# Memory for node statistics per training pass: more nodes split per pass
# means fewer passes over the data.
TREE_MEMORY_MB = 1024


def stratified_split(clean: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Exact stratified train/test split by a seeded hash order.

    T = ceil(test_share * N) learners are test. Class c gets floor(T*n_c/N),
    and the classes with the largest fractional remainders get one more until
    the total is T. Within each class the learners with the smallest seeded
    hash (ties by id) are the test rows.
    """
    h = F.xxhash64(F.lit(seed), F.col(ID))
    keyed = clean.select(ID, LABEL, h.alias("_h"),
                         F.pmod(h, F.lit(SPLIT_BUCKETS)).alias("_bucket"))
    per_bucket = keyed.groupBy(LABEL, "_bucket").agg(F.count(F.lit(1)).alias("_nb"))
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_nb").over(
        Window.partitionBy(LABEL).orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    classes = per_bucket.groupBy(LABEL).agg(F.sum("_nb").alias("_nc"))
    total = F.sum("_nc").over(Window.partitionBy())
    t_all = F.ceil(F.lit(test_share) * total)
    exact = t_all * F.col("_nc") / total
    quotas = classes.select(LABEL, "_nc", F.floor(exact).alias("_base"),
                            (exact - F.floor(exact)).alias("_rem"), t_all.alias("_t"))
    extra_rank = F.row_number().over(Window.orderBy(F.col("_rem").desc(), LABEL))
    left = F.col("_t") - F.sum("_base").over(Window.partitionBy())
    quotas = quotas.select(LABEL, (F.col("_base") + F.when(extra_rank <= left, 1).otherwise(0))
                           .alias("_quota"))
    local = F.row_number().over(Window.partitionBy(LABEL, "_bucket").orderBy("_h", ID))
    # offsets and quotas hold one row per (class, bucket) and per class: bounded.
    ranked = (keyed.withColumn("_local", local)
              .join(F.broadcast(offsets.select(LABEL, "_bucket", "_offset")), [LABEL, "_bucket"])
              .join(F.broadcast(quotas), LABEL))
    test = (F.col("_offset") + F.col("_local")) <= F.col("_quota")
    return ranked.select(ID, LABEL, F.when(test, F.lit("test")).otherwise(F.lit("train"))
                         .alias("split"))


def with_split(clean: DataFrame, split: DataFrame) -> DataFrame:
    return clean.join(split.select(ID, "split"), ID)


def scaling_stats(rows: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population std (0 replaced by 1) of each feature over the train rows."""
    train = rows.where(F.col("split") == "train")
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"m_{f}"), F.stddev_pop(f).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    out = {}
    for f in FEATURES:
        s = row[f"s_{f}"]
        out[f] = (row[f"m_{f}"], 1.0 if (s is None or s == 0) else s)
    return out


def standardize(rows: DataFrame, stats: dict[str, tuple[float, float]],
                keep: tuple[str, ...] = ()) -> DataFrame:
    """z-scores of the six features with train-fitted statistics, train and test alike.

    ``keep`` carries further columns (such as the label) through the same
    projection, so model training needs no join back to the rows.
    """
    return rows.select(ID, "split", *keep, *[((F.col(f) - F.lit(m)) / F.lit(s)).alias(f)
                                             for f, (m, s) in stats.items()])


def assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol=VECTOR).transform(
        rows.withColumn("label", F.col(LABEL).cast("double")))


def fit_logistic_regression(train_scaled: DataFrame, max_iter: int = 1000):
    """L2 logistic regression with C = 1: loss sum + 0.5*||w||^2, intercept unpenalised."""
    n = train_scaled.count()
    lr = LogisticRegression(featuresCol=VECTOR, labelCol="label", maxIter=max_iter,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, tol=1e-8)
    return lr.fit(train_scaled)


def logistic_terms(model, spark) -> DataFrame:
    rows = [("intercept", float(model.intercept))]
    rows += [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def fit_decision_tree(train: DataFrame, max_depth: int = 6, seed: int = 42):
    return DecisionTreeClassifier(featuresCol=VECTOR, labelCol="label", maxDepth=max_depth,
                                  impurity="gini", seed=seed, maxMemoryInMB=TREE_MEMORY_MB,
                                  cacheNodeIds=True).fit(train)


def fit_random_forest(train: DataFrame, trees: int = 200, max_depth: int = 10, seed: int = 42):
    return RandomForestClassifier(featuresCol=VECTOR, labelCol="label", numTrees=trees,
                                  maxDepth=max_depth, featureSubsetStrategy="sqrt",
                                  bootstrap=True, impurity="gini", seed=seed,
                                  maxMemoryInMB=TREE_MEMORY_MB, cacheNodeIds=True).fit(train)


def predictions(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability and prediction (1 exactly when probability > 0.5)."""
    scored = model.transform(rows)
    p = vector_to_array("probability").getItem(1)
    return scored.select(*keep, p.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))


def feature_importance(model, spark) -> DataFrame:
    values = model.featureImportances.toArray()
    rows = [(f, float(v), i) for i, (f, v) in enumerate(zip(FEATURES, values))]
    df = spark.createDataFrame(rows, "feature string, importance double, _pos int")
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), "_pos"))
    return df.select("feature", "importance", rank.cast("int").alias("rank"))


def n_test(n: int, share: float = 0.2) -> int:
    return int(math.ceil(share * n))


def completion_pipeline(rows: DataFrame):
    """Scaling and logistic regression fitted on the training rows, as one model that can be saved and applied to raw learners.

    Learners without all six features get a NaN probability.
    """
    stats = scaling_stats(rows)
    scaled = ", ".join(f"({f} - {m!r}) / {s!r} AS _z_{f}" for f, (m, s) in stats.items())
    scale = SQLTransformer(statement=f"SELECT *, {scaled} FROM __THIS__")
    gather = VectorAssembler(inputCols=[f"_z_{f}" for f in stats], outputCol=VECTOR, handleInvalid="keep")
    train = gather.transform(scale.transform(rows.where(F.col("split") == "train"))).withColumn("label", F.col(LABEL).cast("double"))
    return PipelineModel([scale, gather, fit_logistic_regression(train)])
