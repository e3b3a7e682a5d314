"""The fingerprint index against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from learnlens.llm import fingerprint_index as index


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values: list[int], names: list) -> list:
    """Least name reachable by pairs that differ in up to 3 bits."""
    names, changed = list(names), True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if names[j] < names[i] and (a ^ b).bit_count() <= 3:
                    names[i], changed = names[j], True
    return names


def test_groups_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(8)
    base = ["".join(pick.choices("abcdeéß", k=4)) for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one  TWO", "one two three", "É one\x0btwo\x1fthree", " ".join(base), " ".join(base).upper(), "la " * 5000]
    for i in range(40):
        changed = list(base)
        for _ in range(i % 5):
            changed[pick.randrange(400)] = "new"
        texts.append(" ".join(changed))
    texts += [" ".join(pick.choices(base, k=pick.randint(1, 50))) for _ in range(30)]
    ids = list(range(5, 5 + len(texts)))
    df = spark.createDataFrame([*zip(ids, texts, ids, ids), (5, None, 0, 0), (None, "one two three", 0, 0)], "doc_id long, text string, fp long, first long")
    got = index.group_fingerprints(df).collect()
    prints = [plain_fingerprint(t) for t in texts]
    wanted = {(i, f"{p:016x}", c) for i, p, c in zip(ids, prints, components(prints, ids))}
    assert len(got) == len(texts) + 2 and {tuple(r) for r in got if r["doc_id"] is not None} == wanted
    assert index.group_fingerprints(df.limit(0)).collect() == []


@pytest.mark.parametrize("limit", [1_000_000, 20])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, limit):
    """Also where groups are so large that they are divided once more."""
    monkeypatch.setattr(index, "GROUP_ROWS", limit)
    pick = random.Random(limit)
    values = {pick.getrandbits(64) for _ in range(300)} | {0, 2**64 - 1}
    for v in list(values)[:60]:
        for _ in range(4):
            for _ in range(pick.randint(1, 3)):
                v ^= 1 << pick.randrange(64)
            values.add(v)
    signed = lambda v: v - (v >> 63 << 64)
    values = sorted(values)
    links = index.link_fingerprints(spark.createDataFrame([(signed(v),) for v in values], "fp long")).collect()
    assert all(((r["a"] ^ r["b"]) % 2**64) and r["a"] != r["b"] for r in links)
    names = {signed(v): signed(v) for v in values}
    for _ in values:
        before = dict(names)
        for r in links:
            names[r["a"]] = names[r["b"]] = min(names[r["a"]], names[r["b"]])
        if before == names:
            break
    least = components([v % 2**64 for v in map(signed, values)], list(map(signed, values)))
    assert [names[signed(v)] for v in values] == least


def test_a_dense_ball_of_fingerprints_is_one_group():
    ball = np.array([(1 << a) ^ (1 << b) ^ (1 << c) for a in range(30) for b in range(a, 30) for c in range(b, 30)], np.uint64)
    ball = np.unique(ball)
    ball = ball[np.argsort(index.gray_rank(ball))]
    assert set(index.near(ball, np.zeros(len(ball), np.int64))) == {0}
