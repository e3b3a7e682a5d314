"""Removes lines that repeat an earlier line of the corpus, exactly or up to one word.

Exact copies are found by hash. For near copies each line stands for itself and
for every variant with one word left out; lines within one word of each other (a
word replaced, added or missing) share a variant. Only lines that share their
first or second half with another line can be that close, so only those are
expanded. Matches are verified word by word, and the earliest line stays.

Short lines are common in clean text. They go only as exact copies between lines that
go, so that a copied document leaves no fragment.

A line's place is its document id, the hash of the document's text and its number
in the document; places order the lines of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.joins import BROADCAST_ROWS, broadcast_if_small, with_computed
from learnlens.session import cut_lineage, new_run_dir

#: Shorter lines are too common in clean text to be removed for themselves.
MIN_WORDS = 5


def is_long(line: str) -> str:
    """SQL that tells whether a line has MIN_WORDS or more words (as single spaces separate them)."""
    return f"substring_index({line}, ' ', {MIN_WORDS - 1}) != {line}"


def split_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each line of MIN_WORDS or more words with its place and hash."""
    return (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")))
            .where(is_long("col"))
            .select(F.struct("doc", "text_hash", "pos").alias("place"), F.split("col", " ").alias("words"), F.xxhash64("col").alias("line")))


def half_hashes() -> Column:
    """Hashes of the first and last half of ``words``, cut for partners of the same length, one word more or one less."""
    cut = lambda n: (f"xxhash64('first', {n}, slice(words, 1, shiftright({n}, 1)))",
                     f"xxhash64('last', {n}, slice(words, size(words) - ({n} - shiftright({n}, 1)) + 1, {n} - shiftright({n}, 1)))")
    return F.expr(f"array({', '.join(cut('size(words)') + cut('(size(words) - 1)'))})")


def near_copies(lines: DataFrame) -> DataFrame:
    """Places of lines that have an earlier line within one word, among distinct lines with place and words."""
    hashed = with_computed(lines.select("place", "words"), "h", F.expr("transform(words, w -> xxhash64(w))"))
    summed = with_computed(hashed, "all", F.expr("aggregate(h, 0L, (x, w) -> x ^ w)"))
    # Most variants belong to one line only. Those that lines share are found by their hashes; equal words of a line give one.
    keys = summed.select(F.explode(F.expr(
        "concat(array(xxhash64(size(h), all)), transform(array_distinct(h), w -> xxhash64(size(h) - 1, all ^ w)))")).alias("key"))
    shared = cut_lineage(keys.groupBy("key").count().where("count > 1").select("key"))
    # The word left out (-1: none), the number of words left and their hash in any order.
    variants = summed.select("place", F.explode(F.expr(
        "concat(array(struct(-1 AS gap, size(h) AS n, all AS rest)), "
        "transform(h, (w, i) -> struct(i AS gap, size(h) - 1 AS n, all ^ w AS rest)))")).alias("v")).select("place", "v.*")
    # Lines with the same words in another order share variants too, so that the few that are left are told apart by their words in order.
    ordered = F.expr("xxhash64(IF(gap = -1, words, concat(slice(words, 1, greatest(gap, 0)), slice(words, gap + 2, size(words)))))")
    variants = cut_lineage(variants.withColumn("key", F.xxhash64("n", "rest")).join(broadcast_if_small(shared), "key")
                           .select("place", "gap", "n").join(lines.select("place", "words"), "place")
                           .select("place", "gap", "n", ordered.alias("rest")))
    whole = F.col("gap") == -1
    by_gap = variants.groupBy("n", "rest", "gap").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    by_rest = by_gap.groupBy("n", "rest").agg(
        F.min("first").alias("any"), F.min(F.when(whole, F.col("first"))).alias("whole"), F.sum("lines").alias("lines"))
    # A whole line is close to all lines of its variant; others to the whole one and to those with the same gap.
    pairs = (variants.join(by_rest.where("lines > 1").drop("lines"), ["n", "rest"])
             .join(by_gap.drop("lines"), ["n", "rest", "gap"])
             .select("place", F.explode(F.when(whole, F.array("any")).otherwise(F.array("first", "whole"))).alias("earlier"))
             .where("earlier < place").distinct())
    other = lines.select(F.col("place").alias("earlier"), F.col("words").alias("earlier_words"))
    same = lambda a, b: f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, size({a}))"
    within_one = F.expr(f"{same('words', 'earlier_words')} + {same('reverse(words)', 'reverse(earlier_words)')}"
                        " >= greatest(size(words), size(earlier_words)) - 1")
    return pairs.join(lines, "place").join(other, "earlier").where(within_one).select("place").distinct()


def with_flags(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Add _text_hash, _repeated (the numbers found for each text), _lines and _flags ('1' for a repeated line, up to the last one)."""
    flags = F.expr("""split(array_join(transform(_repeated, (p, k) ->
        concat(repeat('0', p - IF(k = 0, 0, _repeated[k - 1] + 1)), '1')), ''), '')""")
    return (docs.withColumn("_text_hash", F.xxhash64(text)).alias("d")
            .join(found.alias("f"), F.col(f"d.{doc_id}").eqNullSafe(F.col("f.doc"))
                  & (F.col("_text_hash") == F.col("f.text_hash")), "left")
            .select("d.*", F.col("f.repeated").alias("_repeated")).withColumn("_lines", F.split(text, "\n")).withColumn("_flags", flags))


def by_text(repeated: DataFrame) -> DataFrame:
    """The sorted numbers of repeated lines for each text."""
    found = repeated.groupBy("doc", "text_hash").agg(F.sort_array(F.collect_list("pos")).alias("repeated"))
    # The number of repeated lines bounds the size of their lists.
    return F.broadcast(found) if repeated.count() <= BROADCAST_ROWS else found.hint("shuffle_hash")


def copied_short_lines(docs: DataFrame, repeated: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Places of short lines that have an earlier copy, and whose next long lines before and after are repeated or missing."""
    changed = with_flags(docs.select(doc_id, text), by_text(repeated), doc_id, text).where("_repeated IS NOT NULL")
    # A letter for each line: Repeated, Long or short; then k for the short ones that follow or precede a long one that stays.
    marks = F.expr(f"array_join(zip_with(_lines, _flags, (x, flag) -> CASE WHEN flag = '1' THEN 'R' WHEN {is_long('x')} THEN 'L' ELSE 's' END), '')")
    for _ in range(2):
        marks = F.reverse(F.regexp_replace(marks, r"(?:(L)|\G(?!^))s", "$1k"))
    between = (with_computed(changed, "_marks", F.split(marks, ""))
               .select(F.col(doc_id).alias("doc"), F.col("_text_hash").alias("text_hash"),
                       F.posexplode(F.expr("zip_with(_lines, _marks, (x, mark) -> IF(mark = 's', xxhash64(x), NULL))")))
               .where("col IS NOT NULL").select(F.struct("doc", "text_hash", "pos").alias("place"), F.col("col").alias("line")))
    between = cut_lineage(between.distinct())
    wanted = cut_lineage(between.select("line").distinct())
    short = (docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_hash"), F.posexplode(F.split(text, "\n")))
             .where(f"NOT ({is_long('col')})").select(F.struct("doc", "text_hash", "pos").alias("place"), F.xxhash64("col").alias("line")))
    first = cut_lineage(short.join(broadcast_if_small(wanted), "line").groupBy("line").agg(F.min("place").alias("first")))
    return between.join(broadcast_if_small(first), "line").where("place > first").select("place.*")


def find_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove, as doc, text_hash and the sorted array ``repeated`` of their numbers."""
    spark = docs.sparkSession
    lines = split_lines(docs, doc_id, text)
    folder = new_run_dir(spark, "distinct-lines")
    (lines.select("line", "place", half_hashes().alias("halves"))
     .groupBy("line").agg(F.min("place").alias("place"), F.first("halves").alias("halves"), F.count("*").alias("copies"))
     .write.parquet(folder))
    distinct = spark.read.parquet(folder)
    halves = distinct.select("line", "place", F.explode("halves").alias("half"))
    # The halves of one line all differ, so that equal ones come from different lines.
    crowded = cut_lineage(halves.groupBy("half").count().where("count > 1").select("half"))
    first = cut_lineage(halves.join(broadcast_if_small(crowded), "half").select("line", "place").distinct())
    worded = cut_lineage(lines.join(broadcast_if_small(first), ["line", "place"]).select("place", "words").distinct())
    near = near_copies(worded).withColumn("near", F.lit(True))
    firsts = cut_lineage(distinct.select("line", "place", "copies").join(broadcast_if_small(cut_lineage(near)), "place", "left")
                         .where("copies > 1 OR near")
                         .select("line", F.col("place").alias("first"), F.coalesce("near", F.lit(False)).alias("near")))
    repeated = cut_lineage(lines.select("line", "place").join(broadcast_if_small(firsts), "line")
                           .where("near OR place > first").select("place.*").distinct())
    return by_text(cut_lineage(repeated.unionByName(copied_short_lines(docs, repeated, doc_id, text))))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the lines that repeat an earlier one; adds n_lines and n_removed.

    What counts as repeated is judged on the input, not on what is left. Lines of
    under MIN_WORDS words stay, unless they are exact copies and the nearest longer
    lines on both sides go. A null text stays null with 0 lines, an empty one has one
    empty line. Rows with the same id and text are alike in every line and keep the
    same ones. Null ids come before all others. Other columns stay; earlier ones
    called n_lines or n_removed are replaced.
    """
    kept = F.expr("filter(zip_with(_lines, _flags, (line, flag) -> IF(flag = '1', NULL, line)), line -> line IS NOT NULL)")
    joined = with_flags(docs, find_repeated_lines(docs, doc_id, text), doc_id, text)
    changed = F.col("_repeated").isNotNull()
    return (joined.withColumn("n_lines", F.greatest(F.size("_lines"), F.lit(0)))
            .withColumn("n_removed", F.greatest(F.size("_repeated"), F.lit(0)))
            .withColumn(text, F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text)))
            .drop("_text_hash", "_repeated", "_lines", "_flags"))
