"""Every query that has reference SQL beside it must equal that SQL on DuckDB.

Runs on the smallest scale folder and on the folder of odd rows (nulls,
repeated rows, repeated keys, unknown ids).
"""

from __future__ import annotations

import os

import pytest

from learnlens.plans import adaptive, items, learners, proctoring, recommend, sessions
from oracle import assert_same, run_sql

MODULES = [sessions, items, adaptive, proctoring, learners, recommend]

KEYS = {
    "estimate_ability": ["student_id", "assessment_id"],
    "estimate_ability_posterior": ["student_id", "assessment_id"],
    "stop_decision": ["student_id", "assessment_id"],
    "final_scores": ["student_id", "assessment_id"],
    "ability_trajectory": ["answer_id"],
    "resolve_answers": ["answer_id"],
    "ingest_answer_log": ["answer_id"],
    "exposure_asof": ["answer_id"],
    "session_answer_summary": ["student_id", "assessment_id"],
    "next_item": ["student_id", "assessment_id"],
    "next_item_balanced": ["student_id", "assessment_id"],
    "start_sessions": ["student_id", "assessment_id"],
    "replay_sessions": ["answer_id"],
    "replay_balanced_sessions": ["answer_id"],
    "analyze_frames": ["session_id", "frame_id"],
    "frame_signals": ["session_id", "frame_id", "position"],
    "first_signals": ["session_id", "rank"],
    "verify_identity": ["capture_id"],
    "proctoring_report": ["session_id"],
    "grade_quiz_submissions": ["submission_id"],
    "recommend_skills": ["student_index", "rank"],
    "learner_similarity_pairs": ["student_index", "other_index"],
    "quiz_revision_list": ["student_id", "question_id"],
    "shared_face_registrations": ["capture_id", "other_capture_id"],
    "item_fit_report": ["item_id"],
}

# The quadratic reference SQL of these is only run on the smallest folder.
SMALL_ONLY = {"replay_sessions", "replay_balanced_sessions", "ability_trajectory",
              "session_score_report",
              "final_scores", "score_band_distribution"}


def _cases():
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                if hasattr(module, query):
                    yield module, query, getattr(module, name)


CASES = sorted(_cases(), key=lambda c: c[1])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[1] for c in CASES])
def test_query_equals_reference_sql(spark, data_root, case, folder):
    module, query, sql = case
    if folder == "odd" and query in SMALL_ONLY:
        pytest.skip("reference SQL is quadratic; checked on the smallest folder")
    data_dir = os.path.join(data_root, folder)
    expected = run_sql(data_dir, sql)
    got = getattr(module, query)(spark, data_dir)
    assert_same(got, expected, KEYS.get(query) or list(expected.columns))
