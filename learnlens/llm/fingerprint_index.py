"""Groups of documents whose SimHash fingerprints differ in few bits, by an index in Gray order.

Fingerprints that differ in at most MAX_BITS bits agree in one of MAX_BITS + 1 blocks of bits.
So each is sent to one group for each block, by the bits in it, and pairs are only
sought within groups. There, fingerprints are sorted by their rank in the Gray code, which puts
those with like bits next to each other. Runs of them form nodes, runs of nodes form
upper nodes, and each node holds the bits that all its members share. The bits in which the shared
patterns of two nodes differ add up on the way down, and once they are more than MAX_BITS, no member
of one needs comparing with any of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from learnlens.llm.shingle_join import connected_components
from learnlens.session import cut_lineage, new_run_dir

SHINGLE_WORDS = 3
#: Seed of XXH64.
SEED = 42
MAX_BITS = 3
BLOCKS = MAX_BITS + 1
BLOCK_BITS = 64 // BLOCKS
#: Groups of more fingerprints are divided once more, by blocks of the other bits.
GROUP_ROWS = 1_000_000
SUB_BITS = (64 - BLOCK_BITS) // BLOCKS
#: Fingerprints that are indexed together, unless one group is larger.
INDEX_ROWS = 200_000
FAN_OUT = 8
#: Pairs of nodes that are divided at once.
PAIRS = 20_000


def fingerprint(text: bytes) -> int:
    """SimHash of a UTF-8 text: each bit as in more than half of the hashes of its word shingles."""
    words = text.lower().split()  # of bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(SHINGLE_WORDS, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][:len(words) - width + 1].tolist()
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


@F.arrow_udf(LongType())
def fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint(t.as_buffer().to_pybytes()) if t.is_valid else 0 for t in texts], pa.int64())


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give positions that the pairs (a, b) connect their least label."""
    while True:
        x, y = labels[a], labels[b]
        if not (apart := x != y).any():
            return labels
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (labels != (up := labels[labels])).any():
            labels = up


def near(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """For each of the fingerprints, sorted by group and Gray rank, the first position that it is linked with, directly or not.

    Only pairs within a group are links.
    """
    levels = [(values, values, group, group)]  # bits that all members have, bits that any has, first and last group
    while len(levels[-1][0]) > FAN_OUT:
        every, some, first, last = levels[-1]
        at = np.arange(0, len(every), FAN_OUT)
        levels.append((np.bitwise_and.reduceat(every, at), np.bitwise_or.reduceat(some, at),
                       first[at], last[np.minimum(at + FAN_OUT, len(last)) - 1]))
    labels = np.arange(len(values))
    a, b = np.triu_indices(len(levels[-1][0]))
    work = [(len(levels) - 1, a, b)]
    child_a, child_b = (x.ravel() for x in np.indices((FAN_OUT, FAN_OUT)))
    while work:
        level, a, b = work.pop()
        every, some, first, last = levels[level]
        differ = np.bitwise_count((every[a] & ~some[b]) | (every[b] & ~some[a]))
        close = (differ <= MAX_BITS) & (last[a] >= first[b])
        a, b = a[close], b[close]
        if level == 0:
            labels = merge(labels, a, b)
            continue
        # Pairs whose members are all connected by now have nothing to add.
        at = np.arange(0, len(labels), FAN_OUT ** level)
        low, high = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        apart = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b]))
        a, b = a[apart], b[apart]
        for i in range(0, len(a), PAIRS):
            x = (a[i:i + PAIRS, None] * FAN_OUT + child_a).ravel()
            y = (b[i:i + PAIRS, None] * FAN_OUT + child_b).ravel()
            real = (x <= y) & (y < len(levels[level - 1][0]))
            work.append((level - 1, x[real], y[real]))
    return labels


def link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that connect the near fingerprints of each group; the rows of a group come one after another."""

    def links(values: np.ndarray, group: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(values), group))
        values = values[order]
        first = near(values, group[order])
        linked = np.flatnonzero(first != np.arange(len(first)))
        return pa.RecordBatch.from_pydict({"a": values[linked].view(np.int64), "b": values[first[linked]].view(np.int64)})

    held_values, held_groups = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting, n = [], 0
    for batch in batches:
        waiting.append((batch.column("fp").to_numpy().view(np.uint64), batch.column("group").to_numpy()))
        n += batch.num_rows
        if n < INDEX_ROWS:
            continue
        held_values, held_groups = (np.concatenate(x) for x in zip(*waiting))
        whole = int(np.flatnonzero(held_groups != held_groups[-1])[-1]) + 1 if held_groups[0] != held_groups[-1] else 0
        if whole:
            yield links(held_values[:whole], held_groups[:whole])
        waiting = [(held_values[whole:], held_groups[whole:])]
        n = 0  # a large group is put together again only after as many rows more
    if waiting:
        values, groups = (np.concatenate(x) for x in zip(*waiting))
        if len(values):
            yield links(values, groups)


def link_fingerprints(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column fp, each once) which differ in at most MAX_BITS bits."""
    block = F.col("block")
    # Each block in turn is brought to the front; the sign bit plays no part in what follows.
    turned = F.expr(f"shiftleft(fp, block * {BLOCK_BITS}) | shiftrightunsigned(fp, 64 - block * {BLOCK_BITS})")
    copies = distinct.select("fp", F.explode(F.array(*[F.lit(i) for i in range(BLOCKS)])).alias("block")).withColumn("turned", turned)
    copies = copies.withColumn("front", F.shiftrightunsigned("turned", 64 - BLOCK_BITS) * BLOCKS + block)
    # At most BLOCKS * 2**BLOCK_BITS groups, a few MB.
    large = copies.groupBy("front").count().where(F.col("count") > GROUP_ROWS).select("front", F.lit(True).alias("large"))
    parts = F.array(*[F.expr(f"(shiftrightunsigned(turned, {i * SUB_BITS}) & {2 ** SUB_BITS - 1}) * {BLOCKS} + {i} + 1") for i in range(BLOCKS)])
    grouped = copies.join(F.broadcast(large), "front", "left").select(
        "fp", "front", F.explode(F.when(F.col("large"), parts).otherwise(F.array(F.lit(0).cast("long")))).alias("part"))
    group = (F.col("front") * (BLOCKS * 2 ** SUB_BITS + 1) + F.col("part")).alias("group")
    return grouped.select("fp", group).repartition("group").sortWithinPartitions("group").mapInArrow(link_groups, "a long, b long")


def group_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id reachable by links, for each row.

    A text's shingles are all runs of three words (white space apart, A-Z in lower case), repeats included, or
    its whole word sequence if it is shorter. Null texts and those without words have the fingerprint zero and are linked like any other.
    Rows with a null doc_id are grouped too, but name no group: its component_id is
    null if it has no other rows. An empty table gives no rows.
    """
    folder = new_run_dir(docs.sparkSession, "fingerprints")
    docs.select(F.col(doc_id).cast("long").alias("doc_id"), fingerprints(text).alias("fp")).write.parquet(folder)
    rows = docs.sparkSession.read.parquet(folder)
    nodes = cut_lineage(rows.groupBy("fp").agg(F.min("doc_id").alias("first")))
    roots = connected_components(link_fingerprints(nodes.select("fp")))
    # Fingerprints without links keep their own first document.
    linked = roots.join(nodes, roots["node"] == nodes["fp"]).unionByName(
        roots.select("root").distinct().join(nodes, F.col("root") == F.col("fp")).withColumn("node", F.col("root")))
    groups = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    moved = linked.select("fp", "root").distinct().join(groups, "root").select("fp", "component_id")
    named = nodes.join(moved, "fp", "left").select("fp", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(named, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
