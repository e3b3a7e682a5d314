"""Invariants of queries whose result SQL cannot state: splits, models, recommendations,
cold start, proctoring rules, grading, and stream jobs against their batch twins."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from learnlens.operators import items as it
from learnlens.operators import models as md
from learnlens.operators import proctoring as pr
from learnlens.operators import quiz as qz
from learnlens.operators import recommend as rc
from learnlens.plans import learners, proctoring, sessions
from learnlens.sources.tables import SCHEMAS, read_table
from learnlens.streaming import jobs


def test_stratified_split_is_exact_and_stable(spark, odd_dir):
    clean = learners.clean_learner_table(spark, odd_dir)
    split = md.stratified_split(clean)
    n = clean.count()
    rows = split.groupBy("final_completion_status", "split").count().collect()
    test_total = sum(r["count"] for r in rows if r["split"] == "test")
    assert test_total == math.ceil(0.2 * n)
    assert split.select("student_id").distinct().count() == n
    for label in {r["final_completion_status"] for r in rows}:
        n_c = sum(r["count"] for r in rows if r["final_completion_status"] == label)
        t_c = sum(r["count"] for r in rows
                  if r["final_completion_status"] == label and r["split"] == "test")
        assert abs(t_c - test_total * n_c / n) < 1.0
    again = md.stratified_split(clean.repartition(7).orderBy(F.rand(3)))
    assert sorted(split.collect()) == sorted(again.collect())


def test_standardized_train_rows_have_zero_mean_unit_std(spark, odd_dir):
    z = learners.standardize(spark, odd_dir).where("split = 'train'")
    stats = z.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(md.FEATURES)],
                  *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(md.FEATURES)]).first()
    for i in range(len(md.FEATURES)):
        assert abs(stats[f"m{i}"]) < 1e-9
        assert abs(stats[f"s{i}"] - 1.0) < 1e-9


def test_models_beat_majority_class(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    metrics = learners.train_completion_models(spark, data_dir).collect()
    outcomes = learners.clean_learner_table(spark, data_dir).groupBy("final_completion_status").count().collect()
    majority = max(r["count"] for r in outcomes) / sum(r["count"] for r in outcomes)
    assert {r["model"] for r in metrics} == {"Logistic Regression", "Decision Tree",
                                              "Random Forest"}
    for r in metrics:
        for m in ("accuracy", "precision", "recall", "f1"):
            assert 0.0 <= r[m] <= 1.0
        assert r["accuracy"] > majority + 0.05


def test_forest_importances_sum_to_one(spark, small_dir):
    rows = learners.feature_importance(spark, small_dir).collect()
    assert len(rows) == 6
    assert abs(sum(r["importance"] for r in rows) - 1.0) < 1e-9
    assert sorted(r["rank"] for r in rows) == list(range(1, 7))


def test_logistic_regression_matches_newton_solution(spark, small_dir):
    import numpy as np
    z = learners.standardize(spark, small_dir).where("split = 'train'")
    labels = learners.clean_learner_table(spark, small_dir).select("student_id",
                                                                  "final_completion_status")
    data = z.join(labels, "student_id").toPandas()
    x = np.column_stack([np.ones(len(data))] + [data[c].to_numpy() for c in md.FEATURES])
    y = data["final_completion_status"].to_numpy(float)
    w = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * len(md.FEATURES))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + penalty @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + penalty
        w -= np.linalg.solve(hess, grad)
    got = {r["term"]: r["coefficient"] for r in learners.logistic_regression(spark, small_dir).collect()}
    expected = dict(zip(["intercept", *md.FEATURES], w))
    for term, value in expected.items():
        assert abs(got[term] - value) <= 1e-4 * max(1.0, abs(value))


def _profiles(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["skill_profiles"])


def _brute_force(rows):
    kept = [r for r in rows if all(v is not None for v in r)]

    def cos(a, b):
        va, vb = a[1:6], b[1:6]
        na = math.sqrt(sum(x * x for x in va))
        nb = math.sqrt(sum(x * x for x in vb))
        if na == 0 or nb == 0:
            return 0.0
        return sum(x * y for x, y in zip(va, vb)) / (na * nb)
    out = []
    for a in kept:
        ranked = sorted(kept, key=lambda b: (-round(cos(a, b), 12), b[0]))
        for rank, b in enumerate(ranked[1:4], start=1):
            out.append((a[0], rank, b[0], b[6], round(100 * cos(a, b), 2)))
    return sorted(out)


def _brute_force_rows():
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(120):
        vec = [float(rnd.randint(0, 10)) for _ in range(3)] + [float(rnd.randint(0, 100)),
                                                                 float(rnd.randint(0, 50))]
        rows.append((i, *vec, f"skill{i % 5}"))
    rows += [(200 + k, *rows[7][1:6], "copy") for k in range(6)]      # identical vectors
    rows += [(300, 0.0, 0.0, 0.0, 0.0, 0.0, "zero"), (301, 0.0, 0.0, 0.0, 0.0, 0.0, "zero2")]
    rows += [(400, None, 1.0, 1.0, 1.0, 1.0, "null field"), (401, 1.0, 1.0, 1.0, 1.0, 1.0, None)]
    rows += [(500, 2.0, 4.0, 6.0, 8.0, 10.0, "scaled"), (501, 1.0, 2.0, 3.0, 4.0, 5.0, "base")]
    return rows


@pytest.mark.parametrize("cell_sizes", [None, [rc.GLOBAL_CELL], [0.01, rc.GLOBAL_CELL]])
def test_recommendations_equal_brute_force_with_ties_and_zero_vectors(spark, cell_sizes):
    rows = _brute_force_rows()
    got = rc.recommend_skills(_profiles(spark, rows), cell_sizes=cell_sizes).collect()
    got = sorted((r["student_index"], r["rank"], r["other_index"], r["skill"], r["confidence"])
                 for r in got)
    assert got == _brute_force(rows)


def test_vectors_sent_to_several_cells_are_never_broadcast(spark):
    rows = [(i, 1.0 + i % 7, 2.0, 3.0, 50.0 + i % 11, 90.0 + i % 13, "Text Mining") for i in range(50)]
    groups, members = rc._groups(_profiles(spark, rows))
    for pairs in (rc._neighbour_pairs(groups, groups, 0.1), rc._residue_pairs(groups, groups)):
        plan = rc._ranked_candidates(pairs, members)._jdf.queryExecution().executedPlan().toString()
        assert "Broadcast" not in plan


def test_approx_recommendations_recall(spark, small_dir):
    profiles = read_table(spark, small_dir, "skill_profiles")
    approx = rc.approx_recommend_skills(profiles).collect()
    rows = [tuple(r) for r in profiles.collect()]
    kept = [r for r in rows if all(v is not None for v in r)]

    def cos(a, b):
        na = math.sqrt(sum(x * x for x in a[1:6]))
        nb = math.sqrt(sum(x * x for x in b[1:6]))
        return 0.0 if na == 0 or nb == 0 else sum(
            x * y for x, y in zip(a[1:6], b[1:6])) / (na * nb)
    exact = set()
    for a in kept:
        others = sorted((b for b in kept if b[0] != a[0]), key=lambda b: (-cos(a, b), b[0]))
        exact |= {(a[0], b[0]) for b in others[:3]}
    found = {(r["student_index"], r["other_index"]) for r in approx}
    assert len(found & exact) >= 0.9 * len(exact)
    assert all(r["student_index"] != r["other_index"] for r in approx)


def test_cold_start_draws_depend_only_on_seed_and_item(spark, small_dir):
    bank = read_table(spark, small_dir, "item_bank")
    a, rejected = it.cold_start_items(bank, seed=7)
    b, _ = it.cold_start_items(bank.repartition(5).orderBy(F.rand(1)), seed=7)
    c, _ = it.cold_start_items(bank, seed=8)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    for r in a.collect():
        assert 0.8 <= r["a"] <= 1.8
        lo = {"Easy": -1.5, "Medium": -0.5, "Hard": 0.5}[r["difficulty_band"]]
        assert lo <= r["b"] <= lo + 1.0
    assert rejected.where(F.col("difficulty_band").isin("Easy", "Medium", "Hard")).count() == 0


FRAME = "frame_id bigint, session_id string, timestamp_ms bigint, event_time timestamp, " \
        "faces_detected int, face_confidence double, gaze_deviation double, " \
        "head_pose_yaw double, head_pose_pitch double"


def test_frame_rules_boundaries(spark):
    t = dt.datetime(2026, 9, 1)
    rows = [(1, "s", 0, t, 1, 0.9, 0.7, 30.0, -25.0),      # on every boundary: clean
            (2, "s", 2000, t, 0, None, 0.71, 31.0, 0.0),    # no face, head, gaze
            (3, "s", 4000, t, 2, 0.8, None, 0.0, -26.0),    # two faces, head; null gaze
            (3, "s", 4000, t, 2, 0.8, None, 0.0, -26.0)]    # repeated delivery
    out = pr.analyze_frames(spark.createDataFrame(rows, FRAME)).orderBy("frame_id").collect()
    assert [r["clean_frame"] for r in out] == [True, False, False]
    assert [s["type"] for s in out[1]["signals"]] == ["NO_FACE_DETECTED",
                                                      "SUSPICIOUS_HEAD_MOVEMENT", "GAZE_AWAY"]
    assert [s["type"] for s in out[2]["signals"]] == ["MULTIPLE_FACE_DETECTED",
                                                      "SUSPICIOUS_HEAD_MOVEMENT"]
    assert out[2]["signals"][0]["face_count"] == 2


def test_grading_letters(spark):
    questions = spark.createDataFrame(
        [(1, "t", "d", "q", "3:7", "3:7", "10", "", "A", "e", None),
         (2, "t", "d", "q", "1", "2", "3", "4", " C", "e", "f")], SCHEMAS["quiz_questions"])
    t = dt.datetime(2026, 9, 1)
    subs = spark.createDataFrame(
        [(1, "s", 1, "3:7", t), (2, "s", 1, None, t), (3, "s", 2, "3", t), (4, "s", 2, "3 ", t),
         (5, "s", 9, "1", t), (5, "s", 9, "1", t)], SCHEMAS["quiz_submissions"])
    got = {r["submission_id"]: (r["selected_answer"], r["result"])
           for r in qz.grade_submissions(questions, subs).collect()}
    assert got == {1: ("A", "Correct"), 2: ("D", "Wrong"), 3: ("C", "Wrong"), 4: ("D", "Wrong")}


def _split_table(spark, data_dir, name, parts):
    folder = tempfile.mkdtemp(prefix=f"{name}-parts-")
    df = read_table(spark, data_dir, name)
    (df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
     .repartition("_part").write.mode("overwrite").partitionBy("_part").parquet(folder + "/t"))
    files = []
    for root, _, names in os.walk(folder + "/t"):
        files += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    flat = tempfile.mkdtemp(prefix=f"{name}-stream-")
    for i, path in enumerate(sorted(files)):
        os.link(path, os.path.join(flat, f"part-{i:03d}.parquet"))
    return flat


def test_frame_stream_equals_batch_over_batches_and_restart(spark, odd_dir):
    source = _split_table(spark, odd_dir, "proctor_frames", 4)
    out = tempfile.mkdtemp(prefix="frames-out-")
    jobs.frames_job(spark, source, out, max_files_per_trigger=2)
    jobs.frames_job(spark, source, out, max_files_per_trigger=2)   # restart: nothing new
    signals = sorted(map(tuple, jobs.read_signals(spark, out).collect()))
    batch = sorted(map(tuple, proctoring.frame_signals(spark, odd_dir).collect()))
    assert signals == batch
    summary = sorted(map(tuple, jobs.read_summary(spark, out).collect()))
    assert summary == sorted(map(tuple, proctoring.proctoring_summary(spark, odd_dir).collect()))


def test_answer_stream_equals_batch_over_batches(spark, odd_dir):
    source = _split_table(spark, odd_dir, "answer_log", 3)
    out = tempfile.mkdtemp(prefix="answers-out-")
    bank = read_table(spark, odd_dir, "item_bank")
    roster = read_table(spark, odd_dir, "test_sessions")
    jobs.answers_job(spark, source, bank, roster, out, max_files_per_trigger=1)
    ingested = sorted(map(tuple, jobs.read_ingested(spark, out).collect()))
    assert ingested == sorted(map(tuple, sessions.ingest_answer_log(spark, odd_dir).collect()))
    ability = {(r[0], r[1]): (r[2], r[3], r[4]) for r in jobs.read_ability(spark, out).collect()}
    batch = {(r[0], r[1]): (r[2], r[3], r[4])
             for r in sessions.estimate_ability(spark, odd_dir).where("n_answers > 0").collect()}
    assert ability.keys() == batch.keys()
    for key, (n, theta, sem) in batch.items():
        got = ability[key]
        assert got[0] == n and abs(got[1] - theta) <= 1e-4 and abs(got[2] - sem) <= 1e-4


def test_answer_stream_resolves_each_answer_once(spark, monkeypatch):
    """Not once for each table that it writes. The answers are made up for the test."""
    day = dt.datetime(2026, 9, 1)
    bank = spark.createDataFrame([{"item_id": "i", "a": 1.0, "b": 0.0, "c": 0.0}], SCHEMAS["item_bank"])
    roster = spark.createDataFrame([{"student_id": "s", "assessment_id": "t"}] * 2, SCHEMAS["test_sessions"])
    keys = [(1, "s", "i", 1), (1, "s", "i", 1), (2, "s", "i", None), (3, "s", "x", 1), (4, None, "i", 0), (5, "s", None, 0)]
    source, out = tempfile.mkdtemp(prefix="answers-") + "/t", tempfile.mkdtemp(prefix="answers-out-")
    spark.createDataFrame([(i, s, "t", item, r, 1, None, day) for i, s, item, r in keys], SCHEMAS["answer_log"]).coalesce(1).write.parquet(source)
    passed = {}

    def watch(name):
        find, rows = getattr(jobs.an, name), spark.sparkContext.accumulator(0)

        def count(batches):
            for batch in batches:
                rows.add(batch.num_rows)
                yield batch

        passed[name] = rows
        monkeypatch.setattr(jobs.an, name, lambda *args: (found := find(*args)).mapInArrow(count, found.schema))

    watch("answer_status")
    watch("counted_answers")
    jobs.answers_job(spark, source, bank, roster, out)
    assert {name: rows.value for name, rows in passed.items()} == {"answer_status": 5, "counted_answers": 2}
    assert {r["answer_id"]: r["status"] for r in jobs.read_ingested(spark, out).collect()} == {
        1: "ok", 2: "bad_response", 3: "unknown_item", 4: "unknown_session", 5: "unknown_item"}
    assert [tuple(r)[:3] for r in jobs.read_ability(spark, out).collect()] == [("s", "t", 2)]
    assert [tuple(r) for r in jobs.read_exposure(spark, out).collect()] == [("i", 2)]


def test_global_ranks_are_positions_over_many_partitions(spark):
    from learnlens.functions.ranking import with_global_rank

    n = 1_000_000
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = spark.range(0, n, 1, 16).select(F.expr("xxhash64(id) % 1000").alias("p"), "id")
        ranked = with_global_rank(rows, ["p", "id"])
        previous = Window.partitionBy(F.floor(F.col("rank") / 50_000)).orderBy("rank")
        found = ranked.withColumn("before", F.lag(F.struct("p", "id")).over(previous)).agg(
            F.count_distinct("rank"), F.min("rank"), F.max("rank"),
            F.sum((F.col("before") >= F.struct("p", "id")).cast("int"))).first()
    finally:
        spark.conf.set(coalesce, before)
    assert tuple(found) == (n, 1, n, 0)
