"""The text operators with production settings over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.arrow_sequences import read_documents, write_sequences
from learnlens.llm.decontamination import find_contamination
from learnlens.llm.fingerprint_index import group_fingerprints
from learnlens.llm.language_id import fit_language_model, identify_language
from learnlens.llm.line_dedup import remove_repeated_lines
from learnlens.llm.repeated_passages import remove_repeated_passages
from learnlens.llm.repetition import judge_repetition
from learnlens.llm.sentencepiece_codec import decode_pieces, encode_pieces
from learnlens.llm.shingle_join import group_near_duplicates
from learnlens.llm.source_audit import compare_sources
from learnlens.llm.token_counts import with_token_counts
from learnlens.llm.url_filter import judge_urls
from learnlens.session import new_run_dir

#: Addresses that are known to be wanted or not, by host and path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
CONTEXT_TOKENS = 1024
END_ID = 2


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the model's context."""
    counted = with_token_counts(documents(spark, data_dir), tokenizer("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from the documents that aren't held out."""
    docs = documents(spark, data_dir)
    model = fit_language_model(docs.where(~held_out()), F.col("doc_id"))
    return identify_language(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to fetch or keep each page, from its address alone."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures of each document and whether it is long and varied enough to keep."""
    judged = judge_repetition(documents(spark, data_dir))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat",
                         failed.alias("base_failed"), (~failed & ~F.col("repetitive")).alias("kept"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents as Arrow sequences and list the documents found in the files."""
    files = write_sequences(documents(spark, data_dir), new_run_dir(spark, "token-sequences"),
                            tokenizer("byte_bpe_50k.json"), END_ID)
    return read_documents(files)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return find_contamination(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one."""
    return remove_repeated_lines(documents(spark, data_dir)).select("doc_id", "text", "n_lines", "n_removed")


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document, and whether decoding them gives the text back."""
    model = tokenizer("piece_bpe_32k.model")
    coded = decode_pieces(encode_pieces(documents(spark, data_dir), model), model)
    return coded.select("doc_id", "piece_ids", F.greatest(F.size("piece_ids"), F.lit(0)).alias("n_pieces"),
                        F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return group_near_duplicates(documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and hash of each document without the passages that an earlier one holds."""
    cut = remove_repeated_passages(documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from one another, and the terms that tell each one from its language."""
    return compare_sources(documents(spark, data_dir))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies that it belongs to."""
    return group_fingerprints(documents(spark, data_dir))
