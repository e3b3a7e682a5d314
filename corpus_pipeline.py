"""From raw documents to SentencePiece ids: the stages of a training corpus.

Each stage takes the documents its predecessor kept, is written as Parquet in the
shared folder, and read again as the input of the next one, so that a failed run
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm import queries
from learnlens.llm.decontamination import find_contamination
from learnlens.llm.language_id import fit_language_model, identify_language
from learnlens.llm.line_dedup import remove_repeated_lines
from learnlens.llm.sentencepiece_codec import encode_pieces
from learnlens.llm.shingle_join import group_near_duplicates
from learnlens.session import new_run_dir


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters and those unlike any language of the corpus."""
    model = fit_language_model(docs, F.col("doc_id"))
    return identify_language(docs, model).where(~F.col("rejected")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier one; documents of which no word is left go."""
    cut = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = group_near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The ids to train on."""
    return encode_pieces(docs, queries.tokenizer("piece_bpe_32k.model")).select("doc_id", "lang", "source", "piece_ids")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("SentencePiece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
