"""Text operators against plain searches over small tables, held-out accuracy, and tables with odd columns."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from learnlens.llm import queries
from learnlens.llm.decontamination import find_contamination
from learnlens.llm.language_id import fit_language_model, identify_language
from learnlens.llm.line_dedup import remove_repeated_lines
from learnlens.llm.repeated_passages import WIDTH, remove_repeated_passages
from learnlens.llm.repetition import judge_repetition
from learnlens.llm.sentencepiece_codec import encode_pieces
from learnlens.llm.shingle_join import group_near_duplicates
from learnlens.llm.token_counts import with_token_counts

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(pick: random.Random, words: list[str], changes: int) -> list[str]:
    """A copy with some words replaced, left out or added."""
    out = list(words)
    for _ in range(changes):
        at = pick.randrange(len(out))
        out[at:at + pick.randrange(2)] = [f"new{pick.randrange(10 ** 6)}"] * pick.randrange(2)
    return out


def test_near_duplicates_equal_a_search_of_all_pairs(spark):
    pick = random.Random(11)
    texts: list[str | None] = [None, "", "Two words", "two  words", "a b c d e", "A B C D E", "a b c d e f"]
    for _ in range(25):
        base = [f"w{pick.randrange(300)}" for _ in range(pick.choice([8, 30, 120, 400]))]
        texts += [" ".join(edited(pick, base, pick.randrange(1 + len(base) // 25))) for _ in range(pick.randint(1, 8))]
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    for _ in texts:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    found = group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(links) > 40 and len(found) == len(texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_repetition_measures_equal_a_direct_count(spark):
    pick = random.Random(12)
    texts: list[str | None] = [None, "", "\n \n", "a", "x y\nx y\n\n\nx  y", "é# *$%&|<> é#"]
    for n in (7, 8, 9, 16, 60, 300):
        for letters in ("ab", "abcdefgh"):
            texts.append("".join(pick.choice(letters) + pick.choice([" ", " ", "\n", "\t", "# "]) for _ in range(n)))
    found = {r["doc_id"]: r for r in judge_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), (text or "").split("\n")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    sum(bool(WORD.search(x)) and x in lines[:k] for k, x in enumerate(lines)), len(repeated))
        assert tuple(found[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected


def test_removed_stretches_are_counted(spark):
    pick = random.Random(13)
    make = lambda n: "".join(pick.choices("abcdefghijklmnop ", k=n))
    first, second = make(WIDTH), make(3 * WIDTH)
    texts = [first + make(9) + second, make(70) + first + make(5) + second[:WIDTH] + make(1) + second[WIDTH:], first[1:] + make(80)]
    found = {r["doc_id"]: (r["n_removed"], r["n_spans"]) for r in
             remove_repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert found == {0: (0, 0), 1: (4 * WIDTH, 3), 2: (0, 0)}


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    known = queries.documents(spark, folder).where("lang IS NOT NULL AND text RLIKE '[a-z]{3}'").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(known, "doc_id")
    n, right = found.agg(F.count("*"), F.avg(F.expr("int(lang = lang_pred)"))).first()
    assert n > 100 and right > 0.95


@pytest.mark.parametrize("operator", [
    lambda d: with_token_counts(d, BPE), lambda d: encode_pieces(d, PIECES), group_near_duplicates, remove_repeated_lines, remove_repeated_passages,
    judge_repetition, lambda d: find_contamination(d, d.where("doc_id = 2").selectExpr("doc_id AS item_id", "text")),
    lambda d: identify_language(d, fit_language_model(d, F.col("doc_id")))],
    ids=["tokens", "pieces", "near duplicates", "lines", "passages", "repetition", "contamination", "languages"])
def test_columns_of_any_name_change_nothing(spark, operator):
    pick = random.Random(14)
    line = lambda: " ".join("".join(pick.choices("abcdef", k=4)) for _ in range(15))
    shared = line()
    docs = spark.createDataFrame([(i, None if i == 3 else f"{line()}\n{shared}\n{line()}", "x") for i in range(6)], "doc_id long, text string, lang string")
    odd = docs
    for name in ("doc", "text_hash", "words", "word", "line", "hash", "node", "root", "cell", "n", "window", "first", "found", "item_id", "template", "at", "s", "col"):
        odd = odd.withColumn(name, F.lit("odd"))
    plain, other = operator(docs), operator(odd)
    rows = lambda df: sorted(map(repr, df.select(plain.columns).collect()))
    assert rows(other) == rows(plain)


def test_stages_keep_clean_documents_and_act_on_the_rest(spark, tmp_path):
    """Texts are made up of random words of two alphabets."""
    pick = random.Random(15)
    sentence = lambda letters, n: " ".join("".join(pick.choices(letters, k=5)) for _ in range(n))
    texts = [sentence("abcdefgh" if i % 2 else "rstuvwxyz", 60) for i in range(40)]
    item = sentence("abcdefgh", 20)
    texts += [None, "", "12 34 !", texts[1], f"{sentence('abcdefgh', 40)} {item} {sentence('abcdefgh', 9)}",
              " ".join([*texts[3].split()[:59], "abcde"])]
    rows = [(i, t, ("ab" if i % 2 else "rs") if i < 40 else None, "web", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = set(range(40))
    kept = lambda stage, table: {r["doc_id"] for r in stage(spark, table, str(tmp_path)).collect()}
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language ID", "line dedup", "near duplicates", "benchmark decontamination", "SentencePiece encoding"]
    assert kept(corpus_pipeline.known_language, docs) == clean | {43, 44, 45}
    lines = corpus_pipeline.without_repeated_lines(spark, docs, str(tmp_path))
    assert lines.columns == docs.columns
    assert {r["doc_id"] for r in lines.collect()} == clean | {40, 41, 42, 44}
    assert kept(corpus_pipeline.one_of_each_group, docs) == clean | {40, 41, 42, 44}
    assert kept(corpus_pipeline.without_benchmark, docs) == set(range(len(texts))) - {44}
    assert corpus_pipeline.encoded(spark, docs, str(tmp_path)).columns == ["doc_id", "lang", "source", "piece_ids"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == clean
