"""Replays in blocks, in batches and live must give what one replay of the whole log gives."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from learnlens.operators import answers as an
from learnlens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return [read_table(spark, small_dir, t) for t in ("item_bank", "test_sessions", "answer_log")]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def answer_files(log, parts: int) -> str:
    """The log as files of consecutive answer ids, each but the first with some repeats from the one before."""
    width = log.agg(F.max("answer_id")).first()[0] // parts + 1
    folder, flat = tempfile.mkdtemp(prefix="answers-"), tempfile.mkdtemp(prefix="answers-stream-")
    for i in range(parts):
        low = F.col("answer_id") >= i * width
        late = (F.col("answer_id") >= (i - 1) * width) & (F.col("answer_id") % 9 == 0)
        log.where((low | late) & (F.col("answer_id") < (i + 1) * width)).coalesce(1).write.parquet(f"{folder}/{i}")
        [name] = [n for n in os.listdir(f"{folder}/{i}") if n.endswith(".parquet")]
        os.link(f"{folder}/{i}/{name}", f"{flat}/part-{i:03d}.parquet")
    return flat


def _steps(n: int) -> pa.RecordBatch:
    """Answers made up for the test."""
    pick = np.random.default_rng(4)
    items = [None if i % 50 == 0 else [f"i{k}" for k in pick.integers(0, 400, i % 30)] for i in range(n)]
    return pa.RecordBatch.from_pydict({"answer_id": list(range(n)), "theta": pick.integers(-3, 4, n) / 2.0, "n": [i % 30 for i in range(n)],
                                       "items": items, "levels": [None if x is None else ["Apply"] * len(x) for x in items]})


def test_larger_logs_are_deduplicated_by_more_tasks(spark, small_dir, monkeypatch):
    log = read_table(spark, small_dir, "answer_log")
    monkeypatch.setattr(an, "ANSWERS_PER_TASK", 100)
    for by_session in (True, False):
        found = an.distinct_answers(log, by_session)
        assert found.rdd.getNumPartitions() == -(-log.count() // 100)
        assert found.count() == log.select("answer_id").distinct().count()
