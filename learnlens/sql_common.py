"""Shared pieces of the reference SQL that the tests run on DuckDB.

Each query module keeps the SQL that states its result beside its code; these
common table expressions are the parts several of them share: answers once per
id, roster sessions, counted answers and the ability grid.
"""

DISTINCT_ANSWERS = """
answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
roster AS (SELECT DISTINCT student_id, assessment_id FROM test_sessions),
counted AS (
  SELECT an.answer_id, an.student_id, an.assessment_id, an.item_id, an.response,
         an.competency_id AS answer_competency_id, i.competency_id AS item_competency_id,
         i.difficulty_band, i.bloom_level, i.a, i.b, i.c, i.exposure_cap, i.pool_pos
  FROM answers an
  JOIN roster r USING (student_id, assessment_id)
  JOIN item_bank i ON i.item_id = an.item_id
)"""

GRID = """
grid AS (
  SELECT k::INTEGER AS k, k::DOUBLE / 10 AS t,
         exp(-(k::DOUBLE / 10) * (k::DOUBLE / 10) / 2) / sqrt(2 * pi()) AS phi
  FROM range(-30, 31) r(k)
)"""


def p3pl(theta: str, a: str = "a", b: str = "b", c: str = "c") -> str:
    return f"({c} + (1 - {c}) / (1 + exp(-1.702::DOUBLE * {a} * ({theta} - {b}))))"


def information(theta: str, a: str = "a", b: str = "b", c: str = "c") -> str:
    p = p3pl(theta, a, b, c)
    return (f"(CASE WHEN {p} <= {c} OR {p} >= 1 OR (1 - {c}) * (1 - {c}) * {p} <= 0 THEN 0.0 "
            f"ELSE 1.702::DOUBLE * 1.702::DOUBLE * {a} * {a} * ({p} - {c}) * ({p} - {c}) "
            f"* (1 - {p}) / ((1 - {c}) * (1 - {c}) * {p}) END)")


def scaled_score(theta: str) -> str:
    return f"CAST(least(greatest(round_even(500 + 100 * {theta}, 0), 200), 800) AS INTEGER)"


def percentile(theta: str) -> str:
    u = f"(1 / (1 + 0.2316419 * abs({theta})))"
    poly = (f"(0.319381530 * {u} - 0.356563782 * pow({u}, 2) + 1.781477937 * pow({u}, 3)"
            f" - 1.821255978 * pow({u}, 4) + 1.330274429 * pow({u}, 5))")
    tail = f"(exp(-{theta} * {theta} / 2) / sqrt(2 * pi()) * {poly})"
    return f"round(100 * CASE WHEN {theta} < 0 THEN {tail} ELSE 1 - {tail} END, 1) + 0.0"


def band(score: str) -> str:
    return (f"CASE WHEN {score} <= 300 THEN 'Beginner' WHEN {score} <= 450 THEN 'Average' "
            f"WHEN {score} <= 600 THEN 'Good' ELSE 'Excellent' END")


def ability_cte(source: str = "counted", keys: str = "student_id, assessment_id",
                posterior: bool = False, name: str = "ability") -> str:
    """Per group of ``keys`` over ``source`` rows: n_answers, theta and sem (rounded)."""
    p = f"least(greatest({p3pl('g.t', 's.a', 's.b', 's.c')}, 1e-6), 1 - 1e-6)"
    sem = ("sqrt(sum((t - theta_raw) * (t - theta_raw) * w) / sum(w))" if posterior else
           "greatest(0.05, sqrt(sum((t - theta_raw) * (t - theta_raw) * phi) / 61))")
    return f"""
{name}_ll AS (
  SELECT {', '.join('s.' + k.strip() for k in keys.split(','))}, g.k, g.t, g.phi,
         sum(CASE WHEN s.response = 1 THEN ln({p}) ELSE ln(1 - {p}) END) AS l,
         count(*) AS n
  FROM {source} s CROSS JOIN grid g
  GROUP BY ALL
),
{name}_w AS (
  SELECT *, exp(l + ln(phi) - max(l + ln(phi)) OVER (PARTITION BY {keys})) AS w
  FROM {name}_ll
),
{name}_t AS (
  SELECT {keys}, max(n) AS n_answers, sum(t * w) / sum(w) AS theta_raw
  FROM {name}_w GROUP BY ALL
),
{name} AS (
  SELECT {keys}, max(n_answers) AS n_answers, round(max(theta_raw), 4) + 0.0 AS theta,
         round({sem}, 4) + 0.0 AS sem
  FROM {name}_w JOIN {name}_t USING ({keys})
  GROUP BY ALL
)"""
