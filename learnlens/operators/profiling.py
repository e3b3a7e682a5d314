"""Profiling and cleaning of the learner outcome table.

Every profile is a single aggregation pass over the table (one wide ``agg``
with partial aggregation on the map side) reshaped afterwards with ``inline``
of literal structs, so no profile reshuffles the rows per column.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["attendance_percentage", "assessment_score", "assignment_completion_rate",
            "login_frequency", "study_hours", "activity_count"]
LABEL = "final_completion_status"
ID = "student_id"
NUMERIC = [ID, *FEATURES, LABEL]
HIST_BINS = 30
DENSITY_POINTS = 200
QUARTILES = (0.25, 0.5, 0.75)


def _missing(col: str, dtype: str) -> F.Column:
    c = F.col(col)
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_duplicates(learners: DataFrame) -> DataFrame:
    return learners.dropDuplicates()


def drop_nulls(learners: DataFrame) -> DataFrame:
    """Rows with no null and no NaN in any column."""
    return learners.na.drop(how="any")


def clean_learners(learners: DataFrame) -> DataFrame:
    """Repeated rows removed first, then rows with any missing value."""
    return drop_nulls(drop_duplicates(learners))


def select_features(clean: DataFrame) -> DataFrame:
    return clean.select(ID, *FEATURES, LABEL)


def table_shape(learners: DataFrame) -> DataFrame:
    fields = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                       F.lit(f.dataType.simpleString()).alias("data_type"))
              for i, f in enumerate(learners.schema.fields)]
    n_cols = len(learners.schema.fields)
    return (learners.agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.inline(F.array(*fields)), "n_rows", F.lit(n_cols).alias("n_columns")))


def _profiles(learners: DataFrame, quantiles: list[float], accuracy: int) -> DataFrame:
    """Statistics of each numeric column in one pass, with quantiles from a mergeable sketch."""
    cells = []
    for name in NUMERIC:
        x = F.col(name).cast("double")
        cells.append(F.struct(
            F.lit(name).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
            F.min(x).alias("min"), F.percentile_approx(x, F.array(*map(F.lit, quantiles)), accuracy).alias("_near"), F.max(x).alias("max")))
    return learners.agg(F.array(*cells).alias("_p")).select(F.inline("_p"))


def describe_columns(learners: DataFrame, accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Quartiles are exact. A sketch gives a narrow interval around each of them; only values inside
    these are counted one by one, and all values between two intervals as one group. So a
    task orders at most some thousandths of a column's distinct values, however long the table.
    A column without values has a count of 0 and nulls.
    """
    slack = 5 / accuracy  # the sketch errs by 1 / accuracy
    stats = _profiles(learners, [q + side for side in (-slack, slack) for q in QUARTILES], accuracy)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in NUMERIC]
    # One row for each column name, so that broadcasting them is bounded.
    values = (learners.select(F.inline(F.array(*cells))).where("x IS NOT NULL")
              .join(F.broadcast(stats.select("column_name", "_near")), "column_name")
              .withColumn("_begun", F.expr(f"size(filter(slice(_near, 1, {len(QUARTILES)}), b -> b <= x))"))
              .withColumn("_ended", F.expr(f"size(filter(slice(_near, {len(QUARTILES) + 1}, {len(QUARTILES)}), b -> b < x))")))
    groups = (values.groupBy("column_name", "_begun", "_ended", F.when(F.col("_begun") > F.col("_ended"), F.col("x")).alias("_single"))
              .agg(F.count(F.lit(1)).alias("_n"), F.min("x").alias("_low"), F.max("x").alias("_high")))
    end = F.sum("_n").over(Window.partitionBy("column_name").orderBy("_low"))
    total = F.sum("_n").over(Window.partitionBy("column_name"))
    placed = groups.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_n")).withColumn("_total", total)

    def value_at(place: F.Column) -> F.Column:
        """The value at a 0-based place: a single value, or the first or last of a group."""
        known = (F.when(place == F.col("_start"), F.col("_low")).when(place == F.col("_end") - 1, F.col("_high"))
                 .when(F.col("_low") == F.col("_high"), F.col("_low"))
                 .otherwise(F.raise_error(F.lit("a quartile lies outside the interval of its sketch")).cast("double")))
        return F.max(F.when((place >= F.col("_start")) & (place < F.col("_end")), known))

    found = []
    for i, q in enumerate(QUARTILES):
        at = (F.col("_total") - 1) * F.lit(q)
        found += [value_at(F.floor(at)).alias(f"_a{i}"), value_at(F.ceil(at)).alias(f"_b{i}")]
    ranked = placed.groupBy("column_name").agg(*found)
    quartiles = []
    for i, (name, q) in enumerate(zip(("q25", "q50", "q75"), QUARTILES)):
        at, a, b = (F.col("count") - 1) * F.lit(q), F.col(f"_a{i}"), F.col(f"_b{i}")
        quartiles.append(F.when(a == b, a).otherwise((F.ceil(at) - at) * a + (at - F.floor(at)) * b).alias(name))
    return (stats.join(F.broadcast(ranked), "column_name", "left")
            .select("column_name", "count", "mean", "std", "min", *quartiles, "max"))


def approx_describe_columns(learners: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_columns` in a single pass, with quartiles from a sketch."""
    near = [F.col("_near")[i].alias(name) for i, name in enumerate(("q25", "q50", "q75"))]
    return _profiles(learners, list(QUARTILES), accuracy).select("column_name", "count", "mean", "std", "min", *near, "max")


def null_counts(learners: DataFrame) -> DataFrame:
    types = dict(learners.dtypes)
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.count_if(_missing(c, types[c])).alias("n_null"))
             for c in learners.columns]
    return learners.agg(F.array(*cells).alias("_n")).select(F.inline("_n"))


def duplicate_count(learners: DataFrame) -> DataFrame:
    groups = learners.groupBy(*learners.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                      .alias("n_duplicates"))


def validate_table(learners: DataFrame, expected_rows: int = 1500) -> DataFrame:
    types = dict(learners.dtypes)
    missing = None
    for c in learners.columns:
        term = F.count_if(_missing(c, types[c]))
        missing = term if missing is None else missing + term
    stats = learners.agg(F.count(F.lit(1)).alias("_rows"), missing.alias("_missing"))
    checks = F.array(
        F.struct(F.lit("row_count").alias("check"), F.col("_rows").alias("observed"),
                 F.lit(expected_rows).cast("long").alias("expected")),
        F.struct(F.lit("no_nulls").alias("check"), F.col("_missing").alias("observed"),
                 F.lit(0).cast("long").alias("expected")))
    return (stats.select(F.inline(checks))
            .withColumn("passed", F.col("observed") == F.col("expected")))


def class_balance(clean: DataFrame) -> DataFrame:
    per = clean.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return per.select(LABEL, "n", F.round(F.lit(100.0) * F.col("n") / total, 2).alias("percent"))


def head_rows(learners: DataFrame, n: int = 5) -> DataFrame:
    top = learners.orderBy(ID).limit(n)
    return top.select(F.row_number().over(Window.orderBy(ID)).cast("int").alias("row"),
                      *learners.columns)


def _pair_r(x: str, y: str) -> F.Column:
    """Pearson r over rows where both are present; null if undefined.

    SQL text, so a matrix of pairs costs one JVM call per cell.
    """
    xx = f"CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
    yy = f"CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
    return F.expr(f"try_divide(covar_samp({xx}, {yy}), stddev_samp({xx}) * stddev_samp({yy}))")


def correlation_matrix(clean: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of columns; symmetric, diagonal 1 unless null."""
    cols = columns or [*FEATURES, LABEL]
    aggs = []
    for i, x in enumerate(cols):
        for y in cols[i:]:
            r = _pair_r(x, y)
            if x == y:
                r = F.when(r.isNotNull(), F.lit(1.0))
            aggs.append(r.alias(f"{i}_{cols.index(y)}"))
    wide = clean.agg(*aggs)
    cells = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            key = f"{min(i, j)}_{max(i, j)}"
            cells.append(F.struct(F.lit(x).alias("column_x"), F.lit(y).alias("column_y"),
                                  F.col(key).alias("r")))
    return wide.select(F.inline(F.array(*cells)))


def target_correlations(learners: DataFrame) -> DataFrame:
    """r of every numeric column with the label, strongest first (nulls last)."""
    aggs = [(F.when(_pair_r(c, LABEL).isNotNull(), F.lit(1.0)) if c == LABEL
             else _pair_r(c, LABEL)).alias(f"r{i}") for i, c in enumerate(NUMERIC)]
    wide = learners.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"r{i}").alias("r"),
                      F.lit(i).alias("_pos")) for i, c in enumerate(NUMERIC)]
    long = wide.select(F.inline(F.array(*cells)))
    rank = F.row_number().over(Window.orderBy(F.col("r").desc_nulls_last(), "_pos"))
    return long.select("column_name", "r", rank.cast("int").alias("rank"))


def _long_features(clean: DataFrame) -> DataFrame:
    """(feature, label, value) rows: one per learner and feature."""
    cells = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
             for f in FEATURES]
    return clean.select(F.col(LABEL).alias(LABEL), F.inline(F.array(*cells)))


def feature_histogram(clean: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width bins per feature on edges shared by both classes; zero counts included."""
    long = _long_features(clean)
    edges = long.groupBy("feature").agg(F.min("value").alias("_lo0"), F.max("value").alias("_hi0"))
    same = F.col("_lo0") == F.col("_hi0")
    edges = edges.select("feature",
                         F.when(same, F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("lo"),
                         F.when(same, F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("hi"))
    edges = edges.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    # ``edges`` has one row per feature (six), so broadcasting it is bounded.
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1,
                       F.lit(bins)).cast("int"))
    counts = binned.groupBy("feature", LABEL, "bin").agg(F.count(F.lit(1)).alias("n"))
    present = long.select("feature", LABEL).distinct().join(F.broadcast(edges), "feature")
    grid = present.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, ["feature", LABEL, "bin"], "left")
    return out.select(
        "feature", LABEL, "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def feature_density(clean: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density per feature and class on an even grid over the class's range.

    Each task sums the kernels of its learners over whole grids, so the shuffle carries
    at most one row per grid point per task, and no row is made for a learner's part in a point.
    """
    long = _long_features(clean)
    stats = long.groupBy("feature", LABEL).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    step = (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    stats = stats.withColumn("_step", step)
    grid = stats.select("feature", LABEL, "n", "s", "h",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"),
                        "lo", "_step")
    grid = grid.withColumn("x", F.col("lo") + F.col("j") * F.col("_step"))
    # One row per feature and class (six features, two labels), so that broadcasting them is bounded.
    rows = long.join(F.broadcast(stats.where("h > 0").select("feature", LABEL, "h", "lo", "_step")), ["feature", LABEL])

    def kernel_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(["feature", LABEL, "h", "lo", "_step"]).aggregate([("value", "list")])
            for g in groups.to_pylist():
                x = g["lo"] + np.arange(points) * g["_step"]
                z = (x[:, None] - np.array(g["value_list"])) / g["h"]
                key = g["feature"], g[LABEL]
                found[key] = found.get(key, 0.0) + np.exp(-z * z / 2.0).sum(axis=1)
        for (feature, label), sums in found.items():
            yield pa.RecordBatch.from_pydict({"feature": [feature] * points, LABEL: pa.array([label] * points, pa.int32()),
                                              "j": pa.array(range(points), pa.int32()), "_k": sums})

    parts = rows.select("feature", F.col(LABEL).cast("int").alias(LABEL), "h", "lo", "_step", "value").mapInArrow(
        kernel_sums, f"feature string, {LABEL} int, j int, _k double")
    sums = parts.groupBy("feature", LABEL, "j").agg(F.sum("_k").alias("_k"))
    out = grid.join(sums, ["feature", LABEL, "j"], "left")
    valid = F.col("s").isNotNull() & (F.col("s") > 0)
    dens = F.col("_k") / (F.lit(math.sqrt(2 * math.pi)) * F.col("h") * F.col("n"))
    return out.select("feature", LABEL, F.col("j").cast("int").alias("j"), "x",
                      F.when(valid, dens).alias("density"), "n")
