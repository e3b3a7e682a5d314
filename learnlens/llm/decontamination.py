"""Documents that hold benchmark questions, also with other numbers, names or units.

Texts are turned into templates: numbers, capitalized words (names) and units
after a number become typed placeholders, other words lose their punctuation.
Windows of benchmark templates are joined by hash with windows of document
templates. A match counts if a longer run of template words around it agrees and
its slots are consistent: a value of the question always stands for the same
value of the document, and the other way round. Windows of the words themselves, in
lower case, are joined as well: a copy in other case has its capitals elsewhere.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.joins import broadcast_if_small, with_computed
from learnlens.session import cut_lineage

#: A run of this many template words is what makes a document contaminated ...
MIN_RUN = 13
#: ... and it always holds one of the windows of this width that documents are cut into, one every STEP words.
WINDOW = 8
STEP = MIN_RUN - WINDOW + 1
#: Words of a run that must be no placeholder.
MIN_LITERALS = 6
#: Benchmark windows are sent to all tasks, in blocks of this many (about 32 bytes each).
BLOCK_WINDOWS = 1_000_000

#: Units that become a placeholder after a number.
UNITS = ["mm", "cm", "m", "km", "inches", "feet", "miles", "g", "kg", "pounds", "ml", "l", "liters", "litres",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "percent",
         "degrees", "kmh", "mph"]


def with_template(rows: DataFrame, text: str = "text") -> DataFrame:
    """Add ``words`` (without punctuation), ``folded`` (in lower case) and ``template`` (with placeholders #, ~ and @)."""
    replaced = lambda c, *steps: reduce(lambda x, step: F.regexp_replace(x, *step), steps, c)
    clean = with_computed(rows, "_clean", F.trim(replaced(F.coalesce(F.col(text), F.lit("")), (r"[^\p{L}\p{N}\s]+", ""), (r"\s+", " "))))
    # Each step puts one word for another, so that words and template stay aligned.
    template = replaced(F.col("_clean"), (r"(?<![^ ])\p{N}[^ ]*", "#"), (f"# (?:{'|'.join(UNITS)})(?![^ ])", "# ~"),
                        (r"(?<![^ ])\p{Lu}[^ ]*", "@"))
    worded = clean.withColumn("words", F.split("_clean", " "))
    return with_computed(with_computed(worded, "folded", F.split(F.lower("_clean"), " ")), "template", F.split(template, " ")).drop("_clean")


def window_hashes(step: int) -> Column:
    """Every ``step``-th window of ``template`` and of ``folded``: its first word (from 1), whether it is folded, and its hash.

    Null for a text that is too short to match.
    """
    # Slicing would copy the whole array for each window.
    window = lambda words: ", ".join(f"{words}[i + {k}]" for k in range(WINDOW))
    hashed = lambda words, folded: f"""transform(sequence(0, size({words}) - {WINDOW}, {step}),
        i -> struct(i + 1 AS at, {folded} AS by_words, xxhash64({folded}, {window(words)}) AS window))"""
    return F.expr(f"CASE WHEN size(template) >= {MIN_RUN} THEN concat({hashed('template', 'false')}, {hashed('folded', 'true')}) END")


def find_contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of documents and the benchmark items they hold: doc_id, item_id, n_windows, reworded.

    ``reworded`` is true if some slot holds another value than in the benchmark.
    Every window of an item can be met at any place of a document, so a common run
    of MIN_RUN template words with MIN_LITERALS or more literal ones is always
    found, and so is one of MIN_RUN words that differ in case only, if MIN_LITERALS of
    them are no numbers. Texts shorter than that, null and empty ones match nothing. Rows that
    share a doc_id are reported together, rows with a null one aren't reported; other
    columns play no part.
    """
    items = with_template(benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")))
    items = items.select("item_id", F.col("words").alias("item_words"), F.col("folded").alias("item_folded"),
                         F.col("template").alias("item_template"), window_hashes(1).alias("hashes"))
    windows = cut_lineage(items.select("item_id", F.inline("hashes")).select("item_id", F.col("at").alias("item_at"), "window"))
    items = items.drop("hashes")
    blocks = max(1, -(-windows.count() // BLOCK_WINDOWS))
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    places = (with_computed(with_template(texts), "hashes", window_hashes(STEP))
              .select("doc_id", "text_hash", F.inline("hashes")))

    def meet(block: int) -> DataFrame:
        """Matches with one block of windows, whose size BLOCK_WINDOWS bounds."""
        part = windows if blocks == 1 else windows.where(F.pmod("window", F.lit(blocks)) == block)
        return places.join(F.broadcast(part), "window")

    met = cut_lineage(reduce(DataFrame.unionByName, map(meet, range(blocks))).drop("window"))
    # The few texts with a match are read again, to look at the words around it.
    matched = with_template(texts.join(broadcast_if_small(cut_lineage(met.select("doc_id", "text_hash").distinct())),
                                       ["doc_id", "text_hash"])).dropDuplicates(["doc_id", "text_hash"])
    around = met.join(matched, ["doc_id", "text_hash"]).join(items, "item_id")
    # The runs of MIN_RUN words that hold the window and lie within both texts, by their first word (from 1).
    run = lambda words, at: f"slice({words}, {at} + o, {MIN_RUN})"
    slots = f"""filter(zip_with({run('template', 'at')}, zip_with({run('words', 'at')}, {run('item_words', 'item_at')},
        (d, b) -> struct(d AS d, b AS b)), (t, s) -> CASE WHEN t IN ('#', '@', '~') THEN s END), s -> s IS NOT NULL)"""
    starts = f"sequence(greatest(-{STEP - 1}, 1 - at, 1 - item_at), 0)"
    runs = f"""filter(transform({starts}, o ->
        CASE WHEN {run('template', 'at')} = {run('item_template', 'item_at')} AND size({run('template', 'at')}) = {MIN_RUN}
            AND size(filter({run('template', 'at')}, t -> t NOT IN ('#', '@', '~'))) >= {MIN_LITERALS}
        THEN array_distinct({slots}) END), s -> s IS NOT NULL)"""
    consistent = """exists(runs, s -> size(array_distinct(transform(s, x -> x.d))) = size(s)
        AND size(array_distinct(transform(s, x -> x.b))) = size(s))"""
    same_words = f"""exists({starts}, o -> {run('folded', 'at')} = {run('item_folded', 'item_at')}
        AND size({run('folded', 'at')}) = {MIN_RUN} AND size(filter({run('template', 'at')}, t -> t != '#')) >= {MIN_LITERALS})"""
    # Windows that are met both as templates and by their words count once.
    once = f"NOT by_words OR slice(template, at, {WINDOW}) != slice(item_template, item_at, {WINDOW})"
    return (around.where(once).withColumn("runs", F.expr(runs)).withColumn("alike", F.expr(consistent))
            .where(f"alike OR {same_words}")
            .groupBy("doc_id", "item_id").agg(
                F.count("*").alias("n_windows"),
                F.max(F.expr("alike AND exists(runs, s -> exists(s, x -> x.d != x.b))")).alias("reworded")))
