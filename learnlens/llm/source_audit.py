"""Where the sources of one language diverge: exact term statistics of every pair of sources, and each source's most telling terms.

Terms are counted within the tasks, and only their counts are shuffled. A source's
telling terms are those it uses often and its language seldom. Whatever the
totals turn out to be, a term can't be among the first k of its source if k others
have at least its count there, at most its count in the language, and come earlier in
byte order. So each partition keeps only the terms that fewer than k others dominate in
this way (a k-skyband). What is left of all partitions is then ranked exactly.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.session import new_run_dir

#: A term counts in a language if this many of its documents hold it.
MIN_DOCS = 3
TOP_TERMS = 200
#: Shares of a group's terms are whole numbers of this part.
SCALE_STEPS = 3  # thousandths of thousandths of thousandths
#: Different (group, term) pairs that a task counts before it passes them on.
HELD_TERMS = 500_000
#: Cells of the tables of terms by sources that are compared at once.
CELLS = 1_000_000

#: A-Z in lower case; a-z and all bytes of non-ASCII characters as they are; a space for the rest.
_LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, in parts of bounded size."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def part() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, terms in uses.items() for term, n in terms.items()]
        columns = list(zip(*rows)) or [[]] * 5
        uses.clear()
        docs.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.binary()).cast(pa.string()),
             pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], names=["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
            terms = text.as_buffer().to_pybytes().translate(_LETTERS).split(b" ") if text.is_valid else []
            found = Counter(terms)
            found.pop(b"", None)
            uses[lang, source].update(found)
            docs[lang, source].update(found.keys())
        if sum(map(len, uses.values())) > HELD_TERMS:
            yield part()
    yield part()


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), by long division, so that no product overflows."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(SCALE_STEPS):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return 1 + whole


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def skyband(here: np.ndarray, everywhere: np.ndarray, terms: pa.Array, k: int) -> np.ndarray:
    """Positions of all terms that fewer than k others dominate, and of few more.

    Terms are taken in byte order, in runs that double in length, and each run is
    compared with what is left of the runs before it.
    """
    order = pc.sort_indices(terms.cast(pa.binary())).to_numpy().astype(np.int64)
    kept, at, run = np.zeros(0, np.int64), 0, k
    while at < len(order):
        new = order[at:at + run]
        if len(kept) >= k:
            # For each count, from the highest down: the k-th least count in the language among terms with at least that count.
            down = kept[np.argsort(-here[kept], kind="stable")]
            least, bounds = [-x for x in everywhere[down[:k]].tolist()], np.full(len(down), np.iinfo(np.int64).max)
            heapq.heapify(least)
            bounds[k - 1] = -least[0]
            for i, x in enumerate(everywhere[down[k:]].tolist(), k):
                heapq.heappushpop(least, -x)
                bounds[i] = -least[0]
            reach = np.searchsorted(-here[down], -here[new], side="right")
            bound = np.where(reach > 0, bounds[np.maximum(reach, 1) - 1], np.iinfo(np.int64).max)
            new = new[everywhere[new] < bound]
        kept, at, run = np.concatenate([kept, new]), at + run, max(k, at + run)
    return kept


def compare_sources(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                    min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How each source of a language differs from every other one, and in which terms from the language.

    Terms are runs of letters (A-Z in lower case) and non-ASCII characters that at least
    ``min_docs`` documents of the language hold. A term's share in a group is smoothed by one
    occurrence and held as a whole number of billionths, p; groups p and q differ by
    floor((p - q)**2 / q) in it. Everything is computed in whole numbers.

    Rows: lang, source, part, item, value, rank. ``pair`` rows have another source as item and the sum over all
    terms of the language, 0 if it has none. ``term`` rows have a term that the source uses more than the language as a whole does, for the
    first ``top`` ones. Ranks go by value, then by item in byte order. Null texts, languages
    and sources count as empty strings. An empty table gives no rows.

    The list of sources and their totals passes the driver. The result has a row for every pair of sources, so
    that a list too long for the driver would mean a result that nobody could write.
    """
    spark = docs.sparkSession
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in [(lang, "lang"), (source, "source"), (text, "text")]])
    counted = (named.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
               .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("everywhere"), F.collect_list(F.struct("source", "n")).alias("uses"))
               .where(F.col("docs") >= min_docs).drop("docs"))
    folder = new_run_dir(spark, "source-terms")
    counted.write.parquet(folder)
    terms = spark.read.parquet(folder)

    sizes = {r["lang"]: r["n"] for r in terms.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    used = terms.select("lang", F.explode("uses").alias("u")).groupBy("lang", "u.source").agg(F.sum("u.n").alias("n"))
    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for r in named.select("lang", "source").distinct().join(used, ["lang", "source"], "left").orderBy("lang", "source").collect():
        totals[r["lang"]][r["source"]] = (r["n"] or 0) + sizes.get(r["lang"], 0)
    whole = {x: sum(by.values()) - (len(by) - 1) * sizes.get(x, 0) for x, by in totals.items()}
    shared = spark.sparkContext.broadcast((dict(totals), whole))

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over the terms of a partition for each pair of sources."""
        by_lang, _ = shared.value
        places = {x: {s: i for i, s in enumerate(by)} for x, by in by_lang.items()}
        sums = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            uses = batch.column("uses")
            for x in set(langs):
                place, total = places[x], np.array(list(by_lang[x].values()))
                mine = [i for i, y in enumerate(langs) if x == y]
                pairs = sums.setdefault(x, np.zeros((len(place), len(place)), np.int64))
                some = max(1, CELLS // len(place))
                for at in range(0, len(mine), some):
                    counts = np.zeros((len(place), len(mine[at:at + some])), np.int64)
                    for column, i in enumerate(mine[at:at + some]):
                        for use in uses[i].as_py():
                            counts[place[use["source"]], column] = use["n"]
                    p = shares(counts, total[:, None])
                    for i in range(len(place)):
                        pairs[i] += divergence(p[i], p).sum(axis=1)
        for x, pairs in sums.items():
            names = list(by_lang[x])
            for i, name in enumerate(names):
                yield pa.RecordBatch.from_pydict({"lang": [x] * len(names), "source": [name] * len(names), "item": names, "value": pairs[i]})

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The skyband of each group of a partition, with values; groups come one after another."""
        by_lang, all_of = shared.value
        group, held = None, None

        def result() -> pa.RecordBatch:
            p = shares(held["n"].to_numpy(), by_lang[group[0]][group[1]])
            q = shares(held["everywhere"].to_numpy(), all_of[group[0]])
            value = pa.array(divergence(p, q))
            rows = pa.table({"lang": held["lang"], "source": held["source"], "item": held["term"], "value": value}).filter(pa.array(p > q))
            return rows.combine_chunks()

        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                new = table.slice(a, b - a)
                if group == keys[a]:
                    new = pa.concat_tables([held, new])
                elif held is not None:
                    yield from result().to_batches()
                new = new.combine_chunks()
                keep = skyband(new["n"].to_numpy(), new["everywhere"].to_numpy(), new["term"].combine_chunks(), top)
                group, held = keys[a], new.take(pa.array(keep))
        if held is not None:
            yield from result().to_batches()

    schema = "lang string, source string, item string, value long"
    groups = spark.createDataFrame([(x, s) for x, by in totals.items() for s in by], "lang string, source string")
    sums = terms.select("lang", "uses").mapInArrow(differences, schema).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))))
    bands = (terms.select("lang", "term", "everywhere", F.explode("uses").alias("u")).select("lang", "u.source", "term", "u.n", "everywhere")
             .sortWithinPartitions("lang", "source").mapInArrow(telling, schema))
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = [part.withColumn("rank", place).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
              for name, part in [("pair", pairs), ("term", bands)]]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))
