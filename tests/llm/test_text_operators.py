"""Text operators against brute force, library results and round trips. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

from learnlens.llm import token_counts
from learnlens.llm.arrow_sequences import read_documents, write_sequences
from learnlens.llm.decontamination import find_contamination
from learnlens.llm.language_id import fit_language_model, identify_language
from learnlens.llm.line_dedup import remove_repeated_lines
from learnlens.llm.repeated_passages import WIDTH, Pack, find_repeated_passages, pack_up, remove_repeated_passages
from learnlens.llm.repetition import judge_repetition
from learnlens.llm.sentencepiece_codec import decode_pieces, encode_pieces
from learnlens.llm.shingle_join import group_near_duplicates
from learnlens.llm.token_counts import with_token_counts
from learnlens.llm.url_filter import judge_urls
from learnlens.session import new_run_dir

BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lang string, n long"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=pick.randint(2, 7))) for _ in range(n)]


BASE = words(1, 120)
LONG = " ".join(words(2, 3000))
ODD = [None, "", " ", "\n\n", "a", "Été 12  km\t!\n \n x", "日本語 😀 <|endoftext|> it's", "x" * 3000, "ab " * 400, LONG]
TEXTS = [*ODD, " ".join(BASE), " ".join(BASE), " ".join(BASE[:60] + ["changed"] + BASE[61:]),
         " ".join(words(3, 40) + BASE[20:50] + words(4, 40)), "One line that is here twice.\n" + " ".join(words(5, 30)),
         "Other words.\nOne line that is here twice.\nOne line that was here twice."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[10], (None, "no id here", None, None)], SCHEMA)  # a repeated row and a null id


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BPE)
    for r in with_token_counts(docs, BPE).collect():
        assert r["n_tokens"] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)


def test_chunk_maps_compose_to_the_whole_count():
    with open(BPE, "rb") as f:
        machine = token_counts.Transducer(f.read())
    for text in filter(None, TEXTS):
        assert token_counts.count_tokens(machine, text, 7) == token_counts.count_tokens(machine, text)


def test_sequence_files_give_back_every_document(spark, docs):
    from tokenizers import Tokenizer

    library, start = Tokenizer.from_file(BPE), 0
    files = write_sequences(docs, new_run_dir(spark, "sequences-test"), BPE, end_id=2, length=16)
    found = read_documents(files).orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [None, *sorted([*range(len(TEXTS)), 10])]
    for r in found:
        text = "no id here" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(raw))
        start += len(ids)
    assert len(found) == docs.count()


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    for r in decode_pieces(encode_pieces(docs, PIECES), PIECES).collect():
        assert r["piece_ids"] == (None if r["text"] is None else library.encode(r["text"]))
        assert r["decoded"] == r["text"]


def test_near_duplicates_form_groups(docs):
    found = {(r["doc_id"], r["component_id"]) for r in group_near_duplicates(docs).collect()}
    first = {10: 10, 11: 10, 12: 10}
    assert found == {(i, first.get(i, i)) for i in range(len(TEXTS))} | {(None, None)}


def test_repeated_passages_against_brute_force(docs):
    seen, expected = set(), {}
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        windows = [data[k:k + WIDTH] for k in range(len(data) - WIDTH + 1)]
        gone = {b for k, w in enumerate(windows) if w in seen for b in range(k, k + WIDTH)}
        seen.update(windows)
        expected[i] = len(gone), hashlib.sha256(bytes(b for k, b in enumerate(data) if k not in gone)).hexdigest()
    found = remove_repeated_passages(docs).where("doc_id IS NOT NULL").collect()
    assert len(found) == len(TEXTS) + 1
    assert all((r["n_removed"], r["kept_sha256"]) == expected[r["doc_id"]] for r in found)


def test_runs_of_whole_documents_are_not_broadcast(docs):
    keyed = docs.selectExpr("doc_id AS doc", "xxhash64(text) AS text_hash", "text")
    assert "Broadcast" not in find_repeated_passages(keyed)._jdf.queryExecution().executedPlan().toString()


def test_packs_ask_about_anchors_evenly_and_in_few_bytes(docs):
    keyed = docs.selectExpr("coalesce(doc_id, -1) AS doc", "text").coalesce(1)
    stored = keyed.mapInArrow(pack_up, "pack long, size long, docs binary").first()["docs"]
    _, counts, asked = zip(*Pack(bytes(stored), 4).ask_runs())
    assert len(counts) == 4 and max(counts) < 1.3 * min(counts)
    assert sum(map(len, asked)) < 16 * sum(counts)


def test_repeated_and_nearly_repeated_lines_go(docs):
    found = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    assert found[15]["text"] == "Other words." and found[15]["n_removed"] == 2
    assert found[14]["text"] == TEXTS[14] and found[10]["text"] == TEXTS[10]
    assert found[11]["text"] == "" and found[12]["text"] == ""  # a copy, and one with a word replaced
    assert found[0]["text"] is None and found[5]["text"] == TEXTS[5]


def within_one_word(a: list[str], b: list[str]) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


def test_every_line_near_an_earlier_one_goes(spark):
    """Also if lines with the same words in another order come first."""
    pick = random.Random(4)
    lines = ["one two three four five six", "two one three four five six", "two one three four five seven"]
    for _ in range(400):
        old = pick.choice(lines[3:] or [" ".join(words(40, 7))]).split()
        change = pick.randrange(6)
        if change == 0:
            pick.shuffle(old)
        elif change == 1:
            old[pick.randrange(len(old))] = pick.choice("abc")
        elif change == 2:
            old.insert(pick.randrange(len(old) + 1), pick.choice("abc"))
        elif change == 3 and len(old) > 5:
            del old[pick.randrange(len(old))]
        elif change == 4:
            old = pick.choices("abcdefgh", k=pick.randint(5, 9))
        lines.append(" ".join(old))
    found = remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    split = [x.split() for x in lines]
    gone = {i for i, x in enumerate(split) if any(within_one_word(x, y) for y in split[:i])}
    assert 2 in gone and {r["doc_id"] for r in found if r["n_removed"]} == gone


def test_copied_documents_go_with_their_short_lines(spark):
    first, second, other = (" ".join(words(seed, 12)) for seed in (21, 22, 23))
    whole = f"Title\n\n{first}\nShort one.\n{second}\nThe end"
    texts = [whole, whole, f"Title\n{other}\nShort one.\n{second}\nNew end\nThe end", "Title\nThe end"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in remove_repeated_lines(rows).collect()}
    assert found == {0: (whole, 0), 1: ("", 6), 2: (f"Title\n{other}\nShort one.\nNew end", 2), 3: (texts[3], 0)}


def test_repetition_within_a_text(docs):
    found = {r["doc_id"]: r for r in judge_repetition(docs).collect()}
    assert found[8]["repetitive"] and found[8]["n_repeat_words"] == 400 and found[8]["longest_repeat"] == 399
    assert not found[9]["repetitive"] and found[9]["n_words"] == 3000 and found[0]["n_words"] == 0


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A train leaves with 12 people and after 3 hours 12 people remain while others went home early"
    texts = [f"so {item} indeed", item.replace("12", "57").replace("3", "9"), item.replace("12", "57", 1), " ".join(item.split()[:9]), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["reworded"]) for r in found} >= {(0, 7, False), (1, 7, True)}
    assert {r["doc_id"] for r in found} <= {0, 1, 2}


def test_benchmark_items_are_found_in_any_case(spark):
    item = "When Anna goes home. She takes Bus nine to Berlin. There her Brother waits and They walk on together"
    docs = spark.createDataFrame(list(enumerate([item, item.lower(), item.upper(), item.lower()[:50]])), "doc_id long, text string")
    found = find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["reworded"]) for r in found} == {(0, False), (1, False), (2, False)}


def test_lists_of_names_hold_no_benchmark_item(spark):
    item = "Anna Bert Carl Dora Emil and Fritz Gustav Heinrich Ida Julius Konrad Ludwig Martha Nora"
    other = "Paris Rome Oslo Bern Wien and Prag Riga Kiel Bonn Genf Lyon Nizza Turin Basel"
    docs = spark.createDataFrame([(1, other)], "doc_id long, text string")
    assert find_contamination(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect() == []


def test_languages_are_told_apart(spark):
    pick = random.Random(3)
    make = lambda letters: " ".join("".join(pick.choices(letters, k=5)) for _ in range(40))
    rows = [(i, make("abcde" if i % 2 else "vwxyz"), "ab" if i % 2 else "vw", 1) for i in range(80)]
    docs = spark.createDataFrame([*rows, (100, None, None, 1), (101, "12 !", None, 1), (102, "日本語日本語", None, 1)], SCHEMA)
    from pyspark.sql import functions as F

    found = identify_language(docs, fit_language_model(docs.where("doc_id < 40"), F.col("doc_id"))).collect()
    assert all(r["lang_pred"] == r["lang"] and not r["rejected"] for r in found if r["doc_id"] < 100)
    assert all(r["rejected"] for r in found if r["doc_id"] >= 100)
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] in (100, 101))


def test_long_texts_in_an_unknown_language_are_rejected(spark):
    from pyspark.sql import functions as F

    pick = random.Random(4)
    make = lambda letters, n: " ".join("".join(pick.choices(letters, k=5)) for _ in range(n))
    known = [(i, make("abcde" if i % 2 else "vwxyz", 40 if i % 3 else 400), "ab" if i % 2 else "vw", 1) for i in range(160)]
    unknown = [(1000 + n, make("abcdefghijkl", n), None, 1) for n in (400, 4000, 20000)]  # some of its trigrams are known
    docs = spark.createDataFrame([*known, *unknown], SCHEMA)
    found = identify_language(docs, fit_language_model(docs.where("doc_id < 80"), F.col("doc_id"))).collect()
    assert {r["doc_id"] for r in found if r["rejected"]} == {r[0] for r in unknown}


def test_url_rules_and_learned_verdicts(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/1?x=1", "http://b.net/x", "http://b.net", "https://c.org/fr/2#t", "http://new.site/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}
    found = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert [found[i]["rule"] for i in range(7)] == [None, None, "example.net/en/", "net/", None, "org/fr/", None]
    assert (found[2]["host"], found[2]["path"], found[4]["path"], found[0]["host"]) == ("a.example.net", "/en/1", "", "")
    assert found[2]["verdict"] == "allow" and found[3]["verdict"] == "block"
    assert all(r["verdict"] in ("allow", "block") for r in found.values())


def test_columns_named_like_features_stay(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x", 7, "e"), (2, "http://b.org/y", 8, "f")], "page_id long, url string, depth long, entropy string")
    for rules in ({"com/": "block"}, {"com/": "block", "org/": "allow"}):
        assert {tuple(r) for r in judge_urls(pages, rules).select("page_id", "depth", "entropy").collect()} == {(1, 7, "e"), (2, 8, "f")}


def test_pages_of_one_domain_get_either_verdict(spark):
    plain, busy = "http://www.{}/{}/{}", "http://www.{}/{}/{}?id=77123&page=12&ref=345"
    # One in ten ruled addresses has the other form, so that only the domain would tell the labels apart without error.
    # Both domains have the same letters, and so the same entropy.
    ruled = [(busy if (part == "de") == (i % 10 > 0) else plain).format(domain, part, i)
             for i in range(60) for domain, part in (("ab.com", "de"), ("ba.com", "ed"))]
    expected = {form.format(domain, "en", 17): verdict for domain in ("ab.com", "ba.com")
                for form, verdict in ((plain, "allow"), (busy, "block"))}
    pages = spark.createDataFrame([(u,) for u in [*ruled, *expected]], "url string")
    found = judge_urls(pages, {"ab.com/de/": "block", "ba.com/ed/": "allow"}).where("rule IS NULL").collect()
    assert {r["url"]: r["verdict"] for r in found} == expected


def test_suffixes_of_labelled_paths_decide_others(spark):
    """The addresses differ in nothing else: both suffixes have three letters that occur nowhere else."""
    ruled = [f"http://x.com/{part}/{i}.{suffix}" for i in range(100, 160) for part, suffix in (("u", "bdf"), ("v", "gjk"))]
    pages = spark.createDataFrame([(u,) for u in [*ruled, "http://x.com/w/117.bdf", "http://x.com/w/117.gjk"]], "url string")
    found = judge_urls(pages, {"x.com/u/": "block", "x.com/v/": "allow"}).where("rule IS NULL").collect()
    assert {r["url"][-3:]: r["verdict"] for r in found} == {"bdf": "block", "gjk": "allow"}


@pytest.mark.parametrize("operator", [
    lambda d: with_token_counts(d, BPE), lambda d: encode_pieces(d, PIECES), group_near_duplicates, remove_repeated_lines,
    remove_repeated_passages, judge_repetition, lambda d: read_documents(write_sequences(d, new_run_dir(d.sparkSession, "empty-test"), BPE, 2))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
