"""Quality rule against texts that repeat themselves, from a suffix array over their words.

Suffixes are sorted by prefix doubling: their ranks by the first 1, 2, 4, ...
words, re-sorting only those that still tie. Runs of neighbouring suffixes with a
common prefix are the intervals whose longest common prefixes are the maximal
repeated word sequences of the text. Their spans are united, and a text fails if
they cover too much of it or if one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.words import Slice, Words, mix, slices, split_words

#: Repeats shorter than this many words are ordinary language.
MIN_REPEAT = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


class Repeats(NamedTuple):
    """For each text: words inside repeats (first occurrences included) and the words of the longest repeat."""

    covered: np.ndarray
    longest: np.ndarray


def _regroup(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by (major, minor): the order, each entry's rank within its major group, and whether it ties."""
    order = np.lexsort((minor, major))
    a, b = major[order], minor[order]
    new_major = np.r_[True, a[1:] != a[:-1]]
    new = new_major | np.r_[True, b[1:] != b[:-1]]
    at = np.arange(len(order))
    begin, begin_major = (np.maximum.accumulate(np.where(x, at, 0)) for x in (new, new_major))
    tied = ~new | np.r_[~new[1:], False]
    return order, begin - begin_major, tied


def find_repeats(words: Words, min_repeat: int = MIN_REPEAT) -> Repeats:
    """Maximal repeated word sequences of at least ``min_repeat`` words, within each text."""
    n, rows = len(words.hash), len(words.bounds) - 1
    if not n:
        return Repeats(np.zeros(rows, np.int64), np.zeros(rows, np.int64))
    # Words of different texts differ, so that no repeat joins two texts.
    order, rank_in_order, tied = _regroup(np.zeros(n, np.int8), mix(words.hash + mix(words.row.astype(np.uint64) + np.uint64(1))))
    rank = np.empty(n, np.int64)
    rank[order] = rank_in_order
    last = words.bounds[words.row + 1]
    levels, active, width = [rank], order[tied], 1
    while active.size:
        after = active + width
        second = np.where(after < last[active], rank[np.minimum(after, n - 1)], -1)
        order, shift, tied = _regroup(rank[active], second)
        active = active[order]
        rank = rank.copy()
        rank[active] += shift
        levels.append(rank)
        active, width = active[tied], width * 2
    # Suffix order, and the longest common prefix of neighbours by descending powers of two.
    suffixes = np.argsort(rank)
    a, b = suffixes[:-1].copy(), suffixes[1:].copy()
    near = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b = a[near], b[near]
    common, width = np.zeros(len(near), np.int64), 1 << len(levels)
    for level in reversed(levels):
        width //= 2
        same = (a + width <= last[np.minimum(a, n - 1)]) & (b + width <= last[np.minimum(b, n - 1)])
        same &= level[np.minimum(a, n - 1)] == level[np.minimum(b, n - 1)]
        same &= (a < n) & (b < n)
        a, b, common = a + same * width, b + same * width, common + same * width
    lcp = np.zeros(n + 1, np.int64)
    lcp[near + 1] = common
    length = np.zeros(n, np.int64)
    length[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    length[length < min_repeat] = 0
    begins = np.flatnonzero(length)
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, begins, 1)
    np.add.at(depth, begins + length[begins], -1)
    covered = np.bincount(words.row, np.cumsum(depth[:-1]) > 0, minlength=rows).astype(np.int64)
    longest = np.zeros(rows, np.int64)
    np.maximum.at(longest, words.row[begins], length[begins])
    return Repeats(covered, longest)


def count_repeated_lines(text: bytes) -> int:
    """Lines that hold a word and equal an earlier line of the text."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure(part: Slice) -> Iterator[dict[str, np.ndarray]]:
    words = split_words(part)
    rows = len(part.offsets) - 1
    chars = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
    symbols = np.r_[0, np.cumsum(SYMBOLS[part.data])]
    repeats = find_repeats(words)
    raw = part.data.tobytes()
    bounds = part.offsets.tolist()
    yield {
        "n_words": np.diff(words.bounds),
        "word_chars": np.bincount(words.row, chars[words.end] - chars[words.start], minlength=rows).astype(np.int64),
        "n_symbols": symbols[part.offsets[1:]] - symbols[part.offsets[:-1]],
        "n_dup_lines": np.array([count_repeated_lines(raw[a:b]) for a, b in zip(bounds, bounds[1:])], np.int64),
        "n_repeat_words": repeats.covered,
        "longest_repeat": repeats.longest,
    }


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def judge_repetition(docs: DataFrame, text: str = "text", max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """Add the measures of each whole text and ``repetitive``.

    A text is repetitive if repeats of MIN_REPEAT or more words cover more than
    ``max_covered`` of its words or one repeat is longer than ``max_longest``
    words. Null and empty texts have zeros throughout and aren't repetitive.
    Every row is judged by itself; earlier columns of these names are replaced.
    """
    @F.arrow_udf("struct<" + ", ".join(f"{m} long" for m in MEASURES) + ">")
    def measure(texts: pa.Array) -> pa.Array:
        found = [m for part in slices(texts) for m in _measure(part)]
        whole = [pa.array(np.concatenate([m[k] for m in found]) if found else [], pa.int64()) for k in MEASURES]
        return pa.StructArray.from_arrays(whole, MEASURES)

    out = docs.withColumn("_measures", measure(text))
    for m in MEASURES:
        out = out.withColumn(m, F.col(f"_measures.{m}"))
    return out.drop("_measures").withColumn(
        "repetitive", (F.col("n_repeat_words") > max_covered * F.col("n_words")) | (F.col("longest_repeat") > max_longest))
