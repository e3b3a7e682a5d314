"""Column profiles against direct computations."""

from __future__ import annotations

import random

import numpy as np
import pytest

from learnlens.operators import profiling as pf

SCHEMA = ", ".join(f"{c} double" for c in pf.NUMERIC)


def learners(spark, n: int):
    """Columns of all kinds: distinct, few and equal values, two classes, nulls, and none at all."""
    pick = random.Random(n)
    kinds = [lambda: pick.gauss(0, 1), lambda: float(pick.randrange(5)), lambda: 7.0, lambda: float(pick.random() < 0.25),
             lambda: pick.choice([None, pick.random()]), lambda: None, lambda: pick.random() ** 9, lambda: float(pick.randrange(n))]
    return spark.createDataFrame([tuple(kind() for kind in kinds) for _ in range(n)], SCHEMA)


@pytest.mark.parametrize("n, accuracy", [(0, 100), (1, 100), (2, 100), (3, 100), (6, 100), (7, 100), (40, 100), (99, 50), (3001, 100), (20000, 200)])
def test_quartiles_are_exact_whatever_the_sketch(spark, n, accuracy):
    table = learners(spark, n).cache()
    columns = dict(zip(pf.NUMERIC, zip(*table.collect()))) if n else {c: () for c in pf.NUMERIC}
    found = {r["column_name"]: r for r in pf.describe_columns(table, accuracy).collect()}
    assert set(found) == set(pf.NUMERIC)
    for name, values in columns.items():
        known = [v for v in values if v is not None]
        row = found[name]
        assert row["count"] == len(known)
        expected = np.quantile(known, pf.QUARTILES) if known else [None] * 3
        assert [row["q25"], row["q50"], row["q75"]] == [None if e is None else pytest.approx(e, rel=1e-12, abs=1e-15) for e in expected]


def test_sketched_quartiles_lie_near_the_exact_ones(spark):
    table = learners(spark, 3001).cache()
    values = sorted(r[0] for r in table.select(pf.NUMERIC[0]).collect())
    row = pf.approx_describe_columns(table, 100).where(f"column_name = '{pf.NUMERIC[0]}'").first()
    for name, q in zip(("q25", "q50", "q75"), pf.QUARTILES):
        assert abs(values.index(row[name]) - q * 3000) <= 31
