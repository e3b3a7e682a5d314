"""Groups of near-duplicate documents: a Jaccard join on word shingles through parity sketches.

A parity sketch XORs the hashes of a set's elements into cells. Elements that two
sets share cancel out, so the number of cells that differ is at most the size of
the symmetric difference. Two sets of about the same size with a high similarity
therefore agree in many cells, and a join on single cells finds them. A second,
dense sketch of single bits bounds the difference of a candidate pair before its
shingles are compared exactly.

Documents with equal shingle sets form one class from the start. In each cell
only comparisons with one document of the cell are made at first; pairs within a
cell are compared in full only where its documents still lie in different groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from learnlens.llm.joins import broadcast_if_small
from learnlens.llm.words import Slice, mix, slices, split_words, window_hashes
from learnlens.session import cut_lineage, new_run_dir

SHINGLE_WORDS = 5
#: Documents are linked from this similarity on, as a ratio of whole numbers: 100 * shared >= 75 * union.
THRESHOLD = 75
#: Cells of a sketch that are joined on; sets of fewer than SMALL elements need more. Even of the pairs right at the
#: threshold and of most unequal sizes, which agree in the fewest cells, only a few in a million agree in none.
CELLS, CELLS_SMALL, SMALL = 64, 192, 20
#: Elements a cell has on average. Cells with fewer than MIN_IN_CELL say little and aren't joined on.
PER_CELL, MIN_IN_CELL = 6.0, 3
#: Sets up to this size differ by one element on either side if they are linked.
TINY = 7
BITS = 1024


def band_of(size: int) -> int:
    """Size bands grow by 4/3, so that linked sets lie in the same band or in adjacent ones."""
    return int(np.log(size) / np.log(4 / 3) + 1e-9)


def band_cells(elements: np.ndarray, band: int) -> np.ndarray:
    """Hashes of the cells of a set's sketch for one size band."""
    largest = (4 / 3) ** (band + 1)
    cells, wanted = max(2, round(largest / PER_CELL)), CELLS if largest >= SMALL else CELLS_SMALL
    layers = -(-wanted // cells)  # small sets are dealt out several times
    seeds = mix(np.arange(layers, dtype=np.uint64) + np.uint64(band << 16))
    layered = mix(elements[None, :] ^ seeds[:, None])
    cell = (layered >> np.uint64(8)) % np.uint64(cells) + np.arange(layers, dtype=np.uint64)[:, None] * np.uint64(cells)
    used = cell < wanted
    cell, layered = cell[used], layered[used]
    if not len(cell):
        return np.zeros(0, np.uint64)
    order = np.argsort(cell)
    cell = cell[order]
    begin = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    parity = np.bitwise_xor.reduceat(layered[order], begin)
    full = np.diff(np.r_[begin, len(cell)]) >= MIN_IN_CELL
    return mix(parity[full] + cell[begin][full] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band))


def join_keys(elements: np.ndarray) -> np.ndarray:
    """Keys of which two linked sets have at least one in common."""
    n, keys = len(elements), []
    if n <= TINY:
        whole = np.bitwise_xor.reduce(elements)
        keys.append(mix(np.r_[whole, whole ^ elements] + np.r_[np.uint64(n), np.full(n, n - 1, np.uint64)]))
    if n >= TINY - 1:
        keys += [band_cells(elements, band_of(n)), band_cells(elements, band_of(n) + 1)]
    return np.concatenate(keys)


def shingle_sets(part: Slice) -> list[np.ndarray]:
    """Distinct shingle hashes of each text of a slice, sorted; shorter texts have one shingle, texts without words none."""
    words = split_words(part, fold_case=True)
    windows = window_hashes(words.hash, SHINGLE_WORDS)
    out = []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(windows[a:b - SHINGLE_WORDS + 1]))
        else:
            out.append(window_hashes(words.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


@F.arrow_udf(StructType([StructField("n", LongType()), StructField("h1", LongType()), StructField("h2", LongType()),
                         StructField("keys", ArrayType(LongType())), StructField("bits", ArrayType(LongType()))]))
def sketch(texts: pa.Array) -> pa.Array:
    rows = []
    for part in slices(texts):
        for s in shingle_sets(part):
            if not len(s):
                rows.append((0, 0, 0, np.zeros(0, np.int64), np.zeros(0, np.int64)))
                continue
            bits = np.packbits(np.bincount((s % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1).view(np.int64)
            rows.append((len(s), int(mix(s).sum().view(np.int64)), int(np.bitwise_xor.reduce(s).view(np.int64)),
                         join_keys(s).view(np.int64), bits))
    n, h1, h2, keys, bits = zip(*rows) if rows else ([], [], [], [], [])
    lists = lambda x: pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *x])))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(h1, pa.int64()), pa.array(h2, pa.int64()),
                                       lists(keys), lists(bits)], ["n", "h1", "h2", "keys", "bits"])


@F.arrow_udf(ArrayType(LongType()))
def shingles(texts: pa.Array) -> pa.Array:
    sets = [s.view(np.int64) for part in slices(texts) for s in shingle_sets(part)]
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node each node is connected with (node, root), for edges a, b.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. The number of
    rounds grows with the logarithm of the longest path.
    """
    edges = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = cut_lineage(small.select("e.*").where("a != b").distinct())
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def group_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """n_shingles and component_id (smallest doc_id reachable by links) for each document.

    Words are runs of non-white-space with A-Z in lower case; documents are linked
    from a Jaccard similarity of THRESHOLD percent of their distinct shingles.
    Texts without words and null ones have no shingles and are linked with
    nothing. Rows that share a doc_id count as one document, rows with a null one
    as none (their component_id is null). The result has the columns doc_id,
    n_shingles and component_id and a row for each input row.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "shingle-sketches")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    (rows.select("doc_id", "text_hash", sketch("text").alias("s"))
     .select("doc_id", "text_hash", F.xxhash64("s.n", "s.h1", "s.h2").alias("node"), "s.n", "s.keys", "s.bits").write.parquet(folder))
    sketches = spark.read.parquet(folder)
    usable = sketches.where("n > 0 AND doc_id IS NOT NULL")
    # A node stands for all documents with the same shingles.
    nodes = cut_lineage(usable.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.first("n").alias("n"), F.first("bits").alias("bits")))
    cells = usable.select("node", F.explode("keys").alias("cell"))
    shared = cut_lineage(cells.groupBy("cell").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
                         .where("hub != last").drop("last"))
    cells = cut_lineage(cells.join(broadcast_if_small(shared), "cell").distinct())

    def may_link(a: str, b: str) -> Column:
        """Whether the bit sketches of two nodes allow a link."""
        differ = f"aggregate(zip_with({a}.bits, {b}.bits, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x)"
        # With union u and difference d, d <= (1 - t) * u and the sizes add up to 2 * u - d.
        return F.expr(f"{100 + THRESHOLD} * {differ} <= {100 - THRESHOLD} * ({a}.n + {b}.n)")

    def links(pairs: DataFrame) -> DataFrame:
        """Pairs whose shingles, compared in full, reach the threshold."""
        pairs = cut_lineage(pairs)
        compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "doc.*"), "node")
        wanted = broadcast_if_small(cut_lineage(compared))
        # Written rather than cached: the sets are larger than the texts. A repeated row gives its node's set twice.
        written = new_run_dir(spark, "shingle-sets")
        rows.join(wanted, ["doc_id", "text_hash"]).select("node", shingles("text").alias("set")).write.parquet(written)
        sets = spark.read.parquet(written)
        side = lambda x: sets.select(F.col("node").alias(x), F.col("set").alias(f"set_{x}"))
        both = F.size(F.array_intersect("set_a", "set_b"))
        found = cut_lineage(pairs.join(side("a"), "a").join(side("b"), "b")
                            .where(100 * both >= THRESHOLD * (F.size("set_a") + F.size("set_b") - both)).select("a", "b").distinct())
        return found

    # Each node with the first one of its cells that it shares most cells with.
    best = (cells.where("node != hub").groupBy("node", "hub").agg(F.count("*").alias("shared"))
            .groupBy("node").agg(F.max_by("hub", "shared").alias("hub")))
    sketched = nodes.select("node", "n", "bits")
    first = links(best.join(sketched.alias("x"), "node").join(sketched.withColumnRenamed("node", "hub").alias("y"), "hub")
                  .where(may_link("x", "y")).select(F.col("node").alias("a"), F.col("hub").alias("b")))
    # Then whatever is still divided within a cell. Copies of a text are in one group by now and aren't paired.
    roots = connected_components(first)
    rooted = (cells.select("cell", "node").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    divided = rooted.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("cell")
    still_open = cut_lineage(rooted.join(divided, "cell").join(sketched, "node"))
    x, y = still_open.alias("x"), still_open.alias("y")
    rest = x.join(y, (F.col("x.cell") == F.col("y.cell")) & F.expr("x.node < y.node AND x.root != y.root") & may_link("x", "y"))
    second = links(rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    if not second.isEmpty():
        roots = connected_components(first.unionByName(second))
    rooted = nodes.select("node", "doc.doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    first = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    grouped = rooted.join(first, "root").select("node", "component_id")
    return (sketches.select("doc_id", "node", F.col("n").alias("n_shingles")).join(grouped, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
