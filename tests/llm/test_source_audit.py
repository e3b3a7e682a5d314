"""The source comparison against plain whole-number arithmetic. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from learnlens.llm.source_audit import compare_sources, shares, skyband


def expected(rows, min_docs, top):
    rows = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for text, lang, source in rows]
    rows = [(lang, source, ["".join(c.lower() if c.isascii() else c for c in t) for t in terms]) for lang, source, terms in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        mine = [r[1:] for r in rows if r[0] == lang]
        kept = {t for t, n in Counter(t for _, terms in mine for t in set(terms)).items() if n >= min_docs}
        count = {s: Counter(t for x, terms in mine if x == s for t in terms if t in kept) for s in {s for s, _ in mine}}
        whole = sum(count.values(), Counter())
        share = lambda c, t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept))
        differ = lambda p, q: (p - q) ** 2 // q
        for s, c in count.items():
            pairs = [(o, sum(differ(share(c, t), share(d, t)) for t in kept)) for o, d in count.items() if o != s]
            terms = [(t, differ(share(c, t), share(whole, t))) for t in c if share(c, t) > share(whole, t)]
            for part, items in [("pair", pairs), ("term", terms)]:
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, i, v, rank) for rank, (i, v) in enumerate(items, 1) if part == "pair" or rank <= top}
    return out


def test_comparison_is_exact(spark):
    pick = random.Random(5)
    words = ["the", "The", "été", "Été", "naïve", "日本", "x1y", "z_z", "a-b", *("".join(pick.choices("abcÄ", k=3)) for _ in range(60))]
    rows = [(" ".join(pick.choices(words, [1 / (i + 1) for i in range(len(words))], k=pick.randint(0, 40))), pick.choice(["en", "de", None]),
             pick.choice(["s1", "s2", "s3", "", None])) for _ in range(150)]
    rows += [(None, "en", "only nulls"), ("7 8 9", "xx", "no terms"), ("rare words", "xx", "other"), ("same " * 5000, "en", "s1"), rows[0]]
    df = spark.createDataFrame([(*r, 1, "t") for r in rows], "text string, lang string, source string, n long, term string").repartition(5)
    for top in (4, 200):
        got = [tuple(r) for r in compare_sources(df, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == expected(rows, 3, top)
    assert compare_sources(df.limit(0)).collect() == []


def test_skyband_keeps_every_term_that_few_dominate():
    pick = np.random.default_rng(3)
    here, everywhere = pick.geometric(0.2, 3000), pick.geometric(0.1, 3000)
    terms = [f"{x:x}" for x in pick.permutation(3000)]
    kept = set(skyband(here, everywhere, pa.array(terms), 20).tolist())
    for i in range(3000):
        dominating = sum(here[j] >= here[i] and everywhere[j] <= everywhere[i] and terms[j] < terms[i] for j in range(3000))
        assert dominating >= 20 or i in kept
    assert len(kept) < 2000


def test_shares_of_huge_counts_are_exact():
    counts = np.array([0, 1, 10**12, 3 * 10**14])
    assert shares(counts, 7 * 10**14).tolist() == [1 + 10**9 * (int(c) + 1) // (7 * 10**14) for c in counts]
