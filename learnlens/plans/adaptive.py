"""Adaptive-engine jobs: eligibility, next item, session start and log replay.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. The SQL
constants state the same results for DuckDB; the replays are written there from
their definitions (as-of joins and correlated lookups) rather than the pruned
and blocked plans used in Spark, so they check the plans independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learnlens import sql_common as S
from learnlens.operators import ability as ab
from learnlens.operators import adaptive as ad
from learnlens.plans.sessions import _inputs


def eligible_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.eligible_items(*_inputs(spark, data_dir))


def next_item(spark: SparkSession, data_dir: str) -> DataFrame:
    items, sessions, answers = _inputs(spark, data_dir)
    return ad.next_item(items, sessions, answers, ab.estimate_ability(items, sessions, answers))


def next_item_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    items, sessions, answers = _inputs(spark, data_dir)
    return ad.next_item_balanced(items, sessions, answers,
                                 ab.estimate_ability(items, sessions, answers))


def bloom_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.bloom_counts(*_inputs(spark, data_dir))


def start_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.start_sessions(*_inputs(spark, data_dir))


def replay_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.replay_sessions(*_inputs(spark, data_dir))


def replay_sessions_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic replay of sessions that end at their stop: what came later is ignored."""
    items, sessions, answers = _inputs(spark, data_dir)
    return ad.replay_sessions(items, sessions, ad.until_stop(items, sessions, answers))


def replay_balanced_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.replay_balanced_sessions(*_inputs(spark, data_dir))


_EXPOSURE = """
exposure AS (
  SELECT i.item_id, count(c.answer_id) AS exposure
  FROM item_bank i LEFT JOIN counted c ON c.item_id = i.item_id GROUP BY i.item_id
),
open_items AS (
  SELECT i.*, e.exposure FROM item_bank i JOIN exposure e USING (item_id)
  WHERE e.exposure < i.exposure_cap
),
sess AS (SELECT DISTINCT ON (student_id, assessment_id) student_id, assessment_id, competency_id
         FROM test_sessions)"""

ELIGIBLE_ITEMS_SQL = f"WITH {S.DISTINCT_ANSWERS},{_EXPOSURE}" + """
SELECT s.student_id, s.assessment_id, o.item_id
FROM sess s JOIN open_items o ON o.competency_id = s.competency_id
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.student_id = s.student_id
                  AND c.assessment_id = s.assessment_id AND c.item_id = o.item_id)"""

_ABILITY_JOINED = f"WITH {S.DISTINCT_ANSWERS},{S.GRID},{_EXPOSURE}," + S.ability_cte() + """,
st AS (
  SELECT s.student_id, s.assessment_id, s.competency_id, coalesce(a.theta, 0.0) AS theta,
         coalesce(a.n_answers, 0) AS n
  FROM sess s LEFT JOIN ability a USING (student_id, assessment_id)
),
cand AS (
  SELECT st.*, o.item_id, o.bloom_level, o.pool_pos, o.exposure, o.exposure_cap,
         """ + S.information("st.theta", "o.a", "o.b", "o.c") + """ AS info
  FROM st JOIN open_items o ON o.competency_id = st.competency_id
  WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.student_id = st.student_id
                    AND c.assessment_id = st.assessment_id AND c.item_id = o.item_id)
)"""

NEXT_ITEM_SQL = _ABILITY_JOINED + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, assessment_id
                               ORDER BY info DESC, pool_pos) AS rk
  FROM cand
)
SELECT st.student_id, st.assessment_id, st.theta, r.item_id AS next_item_id,
       r.info AS information
FROM st LEFT JOIN ranked r ON r.student_id = st.student_id
  AND r.assessment_id = st.assessment_id AND r.rk = 1"""

_BLOOM_SHARE = ("CASE {l} WHEN 'Remember' THEN 0.10 WHEN 'Understand' THEN 0.20 "
                "WHEN 'Apply' THEN 0.40 WHEN 'Analyze' THEN 0.20 WHEN 'Evaluate' THEN 0.05 "
                "WHEN 'Create' THEN 0.05 ELSE 0.2 END")

NEXT_ITEM_BALANCED_SQL = _ABILITY_JOINED + """,
lvl AS (SELECT student_id, assessment_id, bloom_level, count(*) AS cnt FROM counted GROUP BY ALL),
scored AS (
  SELECT c.*, c.info
         * greatest(0.5, 1 - 0.1 * greatest(0, coalesce(l.cnt, 0)
              - (""" + _BLOOM_SHARE.format(l="c.bloom_level") + """) * greatest(c.n, 1)))
         * greatest(0.3, 1 - 0.5 * c.exposure / c.exposure_cap) AS score
  FROM cand c LEFT JOIN lvl l ON l.student_id = c.student_id
    AND l.assessment_id = c.assessment_id AND l.bloom_level = c.bloom_level
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY student_id, assessment_id
                               ORDER BY score DESC, pool_pos) AS rk
  FROM scored
)
SELECT st.student_id, st.assessment_id, st.theta, r.item_id AS next_item_id,
       r.bloom_level, r.score
FROM st LEFT JOIN ranked r ON r.student_id = st.student_id
  AND r.assessment_id = st.assessment_id AND r.rk = 1"""

BLOOM_COUNTS_SQL = f"WITH {S.DISTINCT_ANSWERS}" + """
SELECT student_id, assessment_id, bloom_level, count(*)::BIGINT AS n FROM counted GROUP BY ALL"""

START_SESSIONS_SQL = f"WITH {S.DISTINCT_ANSWERS},{_EXPOSURE}" + """,
firsts AS (
  SELECT competency_id, item_id, difficulty_band,
         row_number() OVER (PARTITION BY competency_id ORDER BY """ + \
    S.information("0.0::DOUBLE", "a", "b", "c") + """ DESC, pool_pos) AS rk
  FROM open_items
)
SELECT s.student_id || '::' || s.assessment_id AS session_id, s.student_id, s.assessment_id,
       s.competency_id, f.item_id AS next_item_id, f.difficulty_band,
       CASE WHEN f.item_id IS NOT NULL THEN 0.0::DOUBLE END AS ability_estimate,
       CASE WHEN f.item_id IS NOT NULL THEN 1.0::DOUBLE END AS sem,
       f.item_id IS NULL AS stop_test,
       CASE WHEN f.item_id IS NOT NULL THEN 'Session started; first item at median difficulty' END
         AS reason,
       CASE WHEN f.item_id IS NULL THEN 'No items available for this competency' END AS error
FROM sess s LEFT JOIN firsts f ON f.competency_id = s.competency_id AND f.rk = 1"""

# Shared by both replays: resolved answers, running state after each answer.
_REPLAY_BASE = f"WITH {S.GRID}," + """
answers AS (
  SELECT * FROM answer_log QUALIFY row_number() OVER (PARTITION BY answer_id) = 1
),
sess AS (SELECT DISTINCT ON (student_id, assessment_id) student_id, assessment_id,
                competency_id AS session_competency_id FROM test_sessions),
res AS (
  SELECT an.*, s.session_competency_id, s.student_id IS NOT NULL AS known_session,
         i.item_id IS NOT NULL AS known_item, i.competency_id AS item_competency_id,
         i.difficulty_band, i.bloom_level, i.a, i.b, i.c
  FROM answers an LEFT JOIN sess s USING (student_id, assessment_id)
  LEFT JOIN item_bank i ON i.item_id = an.item_id
),
counted AS (SELECT * FROM res WHERE known_session AND known_item),
ex AS (
  SELECT item_id, answer_id,
         row_number() OVER (PARTITION BY item_id ORDER BY answer_id) AS e
  FROM counted
),
steps AS (
  SELECT r.*, (SELECT count(*) FROM counted c WHERE c.student_id = r.student_id
               AND c.assessment_id = r.assessment_id AND c.answer_id <= r.answer_id) AS n
  FROM res r WHERE known_session
),
history AS (
  SELECT s.answer_id AS step_id, c.student_id, c.assessment_id, c.a, c.b, c.c, c.response
  FROM steps s JOIN counted c ON c.student_id = s.student_id
   AND c.assessment_id = s.assessment_id AND c.answer_id <= s.answer_id
),""" + S.ability_cte(source="history", keys="step_id", name="traj") + """,
state AS (
  SELECT s.*, coalesce(t.theta, 0.0) AS theta, coalesce(t.sem, 1.0) AS sem
  FROM steps s LEFT JOIN traj t ON t.step_id = s.answer_id
)"""

REPLAY_SESSIONS_SQL = _REPLAY_BASE + """,
basic AS (
  SELECT *, CASE WHEN n >= 30 THEN 'max_items_reached'
                 WHEN n >= 5 AND sem <= 0.30 THEN 'precision_target_met' ELSE '' END AS stop
  FROM state WHERE known_item
),
cand AS (
  SELECT b.answer_id, i.item_id AS cand_id, i.difficulty_band AS cand_band, i.pool_pos,
         """ + S.information("b.theta", "i.a", "i.b", "i.c") + """ AS info, i.exposure_cap
  FROM basic b JOIN item_bank i ON i.competency_id = b.session_competency_id
  WHERE b.stop = '' AND NOT EXISTS (
    SELECT 1 FROM counted c WHERE c.student_id = b.student_id
      AND c.assessment_id = b.assessment_id AND c.item_id = i.item_id
      AND c.answer_id <= b.answer_id)
),
cand_e AS (
  SELECT cand.*, coalesce(ex.e, 0) AS e
  FROM cand ASOF LEFT JOIN ex ON ex.item_id = cand.cand_id AND cand.answer_id >= ex.answer_id
),
best AS (
  SELECT * FROM cand_e WHERE e < exposure_cap
  QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY info DESC, pool_pos) = 1
),
out AS (
  SELECT b.answer_id, b.student_id, b.assessment_id, NULL::VARCHAR AS error,
         (b.stop <> '' OR x.cand_id IS NULL) AS stop_test,
         CASE WHEN b.stop <> '' THEN b.stop WHEN x.cand_id IS NULL THEN 'item_pool_exhausted' END
           AS stop_reason,
         CASE WHEN b.stop = '' THEN x.cand_id END AS next_item_id,
         CASE WHEN b.stop = '' AND x.cand_id IS NOT NULL THEN b.session_competency_id END
           AS competency_id,
         CASE WHEN b.stop = '' THEN x.cand_band END AS difficulty_band,
         b.theta AS ability_estimate, b.sem,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + S.scaled_score("b.theta") + """ END
           AS scaled_score,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + S.percentile("b.theta") + """ END
           AS percentile,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + \
    S.band(S.scaled_score("b.theta")) + """ END AS performance_band,
         CASE WHEN b.stop <> '' THEN b.n END::BIGINT AS items_administered,
         CASE WHEN b.stop = '' AND x.cand_id IS NOT NULL THEN
           'Student answered ' || lower(b.difficulty_band) || ' question '
           || CASE WHEN b.response = 1 THEN 'correctly' ELSE 'incorrectly' END
           || '; ability estimate updated to ' || printf('%+.3f', b.theta) END AS reason
  FROM basic b LEFT JOIN best x USING (answer_id)
)
SELECT * FROM out
UNION ALL
SELECT answer_id, student_id, assessment_id,
       CASE WHEN NOT known_session THEN 'Session not found'
            ELSE 'Item ' || item_id || ' not found' END,
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM res WHERE NOT known_session OR NOT known_item"""

REPLAY_BALANCED_SESSIONS_SQL = _REPLAY_BASE + """,
bal AS (
  SELECT *, coalesce(competency_id, session_competency_id) AS use_comp,
         CASE WHEN n >= 30 THEN 'max_items_reached'
              WHEN n >= 5 AND sem <= 0.28 THEN 'precision_target_met' ELSE '' END AS stop
  FROM state
),
cand AS (
  SELECT b.answer_id, b.n, i.item_id AS cand_id, i.difficulty_band AS cand_band,
         i.bloom_level AS cand_level, i.competency_id AS cand_comp, i.pool_pos, i.exposure_cap,
         """ + S.information("b.theta", "i.a", "i.b", "i.c") + """ AS info,
         (SELECT count(*) FROM counted c WHERE c.student_id = b.student_id
            AND c.assessment_id = b.assessment_id AND c.answer_id <= b.answer_id
            AND c.bloom_level = i.bloom_level) AS lvl_cnt
  FROM bal b JOIN item_bank i ON i.competency_id = b.use_comp
  WHERE b.stop = '' AND NOT EXISTS (
    SELECT 1 FROM counted c WHERE c.student_id = b.student_id
      AND c.assessment_id = b.assessment_id AND c.item_id = i.item_id
      AND c.answer_id <= b.answer_id)
),
cand_e AS (
  SELECT cand.*, coalesce(ex.e, 0) AS e
  FROM cand ASOF LEFT JOIN ex ON ex.item_id = cand.cand_id AND cand.answer_id >= ex.answer_id
),
best AS (
  SELECT *, info * greatest(0.5, 1 - 0.1 * greatest(0, lvl_cnt
              - (""" + _BLOOM_SHARE.format(l="cand_level") + """) * greatest(n, 1)))
            * greatest(0.3, 1 - 0.5 * e / exposure_cap) AS score
  FROM cand_e WHERE e < exposure_cap
  QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY score DESC, pool_pos) = 1
),
out AS (
  SELECT b.answer_id, b.student_id, b.assessment_id, NULL::VARCHAR AS error,
         (b.stop <> '' OR x.cand_id IS NULL) AS stop_test,
         CASE WHEN b.stop <> '' THEN b.stop WHEN x.cand_id IS NULL THEN 'pool_exhausted' END
           AS stop_reason,
         CASE WHEN b.stop = '' THEN x.cand_id END AS next_item_id,
         CASE WHEN b.stop = '' THEN x.cand_comp END AS competency_id,
         CASE WHEN b.stop = '' THEN x.cand_band END AS difficulty_band,
         CASE WHEN b.stop = '' THEN x.cand_level END AS bloom_level,
         CASE WHEN b.stop <> '' OR x.cand_id IS NOT NULL THEN b.theta END AS ability_estimate,
         CASE WHEN b.stop <> '' OR x.cand_id IS NOT NULL THEN b.sem END AS sem,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + S.scaled_score("b.theta") + """ END
           AS scaled_score,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + S.percentile("b.theta") + """ END
           AS percentile,
         CASE WHEN b.stop <> '' OR x.cand_id IS NULL THEN """ + \
    S.band(S.scaled_score("b.theta")) + """ END AS performance_band,
         CASE WHEN b.stop <> '' THEN b.n END::BIGINT AS items_administered
  FROM bal b LEFT JOIN best x USING (answer_id)
)
SELECT * FROM out
UNION ALL
SELECT answer_id, student_id, assessment_id, 'Session not found',
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM res WHERE NOT known_session"""
