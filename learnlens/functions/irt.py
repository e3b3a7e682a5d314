"""Item response theory as Spark column expressions.

Three-parameter logistic (3PL) curves, Fisher information, the ability grid
used for expected a posteriori (EAP) estimation, and the 200-800 score scale.
Everything here is a pure Column builder, so it runs inside whole-stage codegen
or inside higher-order array functions; nothing calls back into Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scaling constant of the logistic approximation to the normal ogive.
D = 1.702
# Ability grid: -3.0 to 3.0 in steps of 0.1 (61 points), each k/10 exactly.
GRID = [k / 10 for k in range(-30, 31)]
N_GRID = len(GRID)
# Probability clamp inside the likelihood.
P_FLOOR = 1e-6
P_CEIL = 1 - 1e-6
# Shortest standard error an ability estimate reports under the prior-grid rule.
SEM_FLOOR = 0.05


def normal_pdf(x: float) -> float:
    return math.exp(-x * x / 2.0) / math.sqrt(2.0 * math.pi)


PRIOR = [normal_pdf(t) for t in GRID]
LOG_PRIOR = [math.log(p) for p in PRIOR]
# Moments of the prior weights over the grid, used by the prior-grid SEM.
PRIOR_S0 = sum(PRIOR)
PRIOR_S1 = sum(t * p for t, p in zip(GRID, PRIOR))
PRIOR_S2 = sum(t * t * p for t, p in zip(GRID, PRIOR))

# Abramowitz and Stegun 26.2.17 coefficients of the normal tail polynomial.
TAIL_P = 0.2316419
TAIL_COEFFS = [0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429]

# Bands of the 200-800 reporting scale: upper bound (inclusive) and name.
BANDS = [(300, "Beginner"), (450, "Average"), (600, "Good")]
TOP_BAND = "Excellent"


def _c(x) -> Column:
    """A Column as is, a string as a column name, anything else as a literal."""
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def grid_array() -> Column:
    return F.array(*[F.lit(float(t)) for t in GRID])


def p_correct(theta, a, b, c) -> Column:
    """3PL probability of a correct answer."""
    theta, a, b, c = map(_c, (theta, a, b, c))
    return c + (F.lit(1.0) - c) / (F.lit(1.0) + F.exp(F.lit(-D) * a * (theta - b)))


def information(theta, a, b, c) -> Column:
    """Fisher information of a 3PL item; 0 where p <= c, p = 1 or the denominator <= 0."""
    theta, a, b, c = map(_c, (theta, a, b, c))
    p = p_correct(theta, a, b, c)
    den = (F.lit(1.0) - c) * (F.lit(1.0) - c) * p
    num = F.lit(D * D) * a * a * (p - c) * (p - c) * (F.lit(1.0) - p)
    return F.when((p <= c) | (p >= F.lit(1.0)) | (den <= F.lit(0.0)), F.lit(0.0)).otherwise(num / den)


def _num(x: float) -> str:
    """A double literal in Spark SQL text."""
    return f"CAST({float(x)!r} AS DOUBLE)"


def p_correct_sql(theta: str, a: str, b: str, c: str) -> str:
    """SQL text of the 3PL probability (see :func:`p_correct`)."""
    return f"({c} + (1D - {c}) / (1D + exp({_num(-D)} * {a} * ({theta} - {b}))))"


def information_from_p(p, a, c) -> Column:
    """Fisher information from an already computed 3PL probability ``p``."""
    p, a, c = map(_c, (p, a, c))
    den = (F.lit(1.0) - c) * (F.lit(1.0) - c) * p
    num = F.lit(D * D) * a * a * (p - c) * (p - c) * (F.lit(1.0) - p)
    return F.when((p <= c) | (p >= F.lit(1.0)) | (den <= F.lit(0.0)), F.lit(0.0)).otherwise(num / den)


def log_factor(t: float, a: str, b: str, c: str, response: str) -> Column:
    """Log-likelihood contribution of one answer at grid point ``t``.

    A response of exactly 1 is right; 0, 2, -1 and null all count as wrong.
    Built from SQL text, so a whole family of 61 columns costs 61 calls into
    the JVM rather than one per expression node.
    """
    p = f"least(greatest({p_correct_sql(_num(t), a, b, c)}, {_num(P_FLOOR)}), {_num(P_CEIL)})"
    return F.expr(f"CASE WHEN {response} = 1 THEN ln({p}) ELSE ln(1D - {p}) END")


def loglik_columns(a: str = "a", b: str = "b", c: str = "c", response: str = "response",
                   prefix: str = "ll") -> list[Column]:
    """One log-factor column per grid point, named ``{prefix}0 .. {prefix}60``."""
    return [log_factor(t, a, b, c, response).alias(f"{prefix}{k}") for k, t in enumerate(GRID)]


def loglik_names(prefix: str = "ll") -> list[str]:
    return [f"{prefix}{k}" for k in range(N_GRID)]


def with_eap(df: DataFrame, loglik: list[str], n_answers: str, keep: list[str],
             sem_method: str = "prior_grid", round_to: int = 4) -> DataFrame:
    """Select ``keep`` plus EAP ``theta`` and ``sem`` from 61 summed log-likelihood columns.

    Works in log space (the largest log-weight is subtracted before ``exp``), so
    long sessions never underflow. ``sem_method`` is ``prior_grid`` (spread of
    the prior weights around theta over the 61 points, floored at 0.05) or
    ``posterior`` (posterior standard deviation). With no counted answers the
    result is theta 0, sem 1. Both are rounded to ``round_to`` decimals.

    The work is staged over a few projections of plain arithmetic so every
    intermediate is computed once per row and the chain stays in whole-stage
    codegen; the expressions are SQL text, one JVM call per column.
    """
    if sem_method not in ("prior_grid", "posterior"):
        raise ValueError(f"unknown sem_method {sem_method!r}")
    k = range(N_GRID)
    q = [f"`{c}`" for c in keep]
    lw = [f"`{c}` + {_num(lp)} AS _lw{i}" for i, (c, lp) in enumerate(zip(loglik, LOG_PRIOR))]
    step1 = df.selectExpr(*q, f"`{n_answers}` AS _n", *lw)
    step2 = step1.selectExpr(*q, "_n", *[f"_lw{i}" for i in k],
                             "greatest(" + ", ".join(f"_lw{i}" for i in k) + ") AS _m")
    step3 = step2.selectExpr(*q, "_n", *[f"exp(_lw{i} - _m) AS _w{i}" for i in k])
    den = _sum_sql([f"_w{i}" for i in k])
    num = _sum_sql([f"_w{i} * {_num(GRID[i])}" for i in k])
    step4 = step3.selectExpr(*q, "_n", *[f"_w{i}" for i in k], f"{den} AS _den",
                             f"({num}) / ({den}) AS _theta")
    if sem_method == "prior_grid":
        sem = (f"greatest({_num(SEM_FLOOR)}, sqrt(({_num(PRIOR_S2)} - {_num(2.0 * PRIOR_S1)} * _theta"
               f" + {_num(PRIOR_S0)} * _theta * _theta) / {_num(N_GRID)}))")
    else:
        var = _sum_sql([f"_w{i} * ({_num(GRID[i])} - _theta) * ({_num(GRID[i])} - _theta)"
                        for i in k])
        sem = f"sqrt(({var}) / _den)"
    return step4.selectExpr(
        *q, f"CASE WHEN _n > 0 THEN round(_theta, {round_to}) ELSE 0D END AS theta",
        f"CASE WHEN _n > 0 THEN round({sem}, {round_to}) ELSE 1D END AS sem")


def _sum_sql(terms: list[str]) -> str:
    """Balanced sum of SQL terms (keeps the expression tree shallow)."""
    while len(terms) > 1:
        terms = [f"({terms[i]} + {terms[i + 1]})" if i + 1 < len(terms) else terms[i]
                 for i in range(0, len(terms), 2)]
    return terms[0]


def scaled_score(theta) -> Column:
    """500 + 100*theta, rounded half to even, clamped to [200, 800]."""
    theta = _c(theta)
    return F.least(F.greatest(F.rint(F.lit(500.0) + F.lit(100.0) * theta), F.lit(200.0)),
                   F.lit(800.0)).cast("int")


def normal_percentile(theta) -> Column:
    """Normal CDF of theta in percent (1 decimal), by the polynomial tail approximation."""
    theta = _c(theta)
    u = F.lit(1.0) / (F.lit(1.0) + F.lit(TAIL_P) * F.abs(theta))
    poly = F.lit(0.0)
    for power, coeff in enumerate(TAIL_COEFFS, start=1):
        poly = poly + F.lit(coeff) * F.pow(u, F.lit(float(power)))
    pdf = F.exp(-theta * theta / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))
    tail = pdf * poly
    return F.round(F.lit(100.0) * F.when(theta < 0, tail).otherwise(F.lit(1.0) - tail), 1)


def performance_band(score) -> Column:
    score = _c(score)
    expr = None
    for upper, name in BANDS:
        expr = (F.when(score <= upper, F.lit(name)) if expr is None
                else expr.when(score <= upper, F.lit(name)))
    return expr.otherwise(F.lit(TOP_BAND))


def score_columns(theta) -> list[Column]:
    """scaled_score, percentile and performance_band of an ability column."""
    s = scaled_score(theta)
    return [s.alias("scaled_score"), normal_percentile(theta).alias("percentile"),
            performance_band(s).alias("performance_band")]


def stop_reason(n, sem, threshold: float, max_items: int = 30, min_items: int = 5) -> Column:
    """Stop rule: max_items_reached, else precision_target_met, else ''."""
    n, sem = _c(n), _c(sem)
    return (F.when(n >= max_items, F.lit("max_items_reached"))
            .when((n >= min_items) & (sem <= F.lit(threshold)), F.lit("precision_target_met"))
            .otherwise(F.lit("")))
