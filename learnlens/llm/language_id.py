"""Language of whole texts by the nearest of several centroids per language.

A text is the TF-IDF vector of its byte trigrams, hashed to a fixed number of
dimensions and scaled to length one. Each language has a few centroids, found by
clustering labelled texts on the sphere, so that a language may hold unlike kinds
of text. A text gets the language of the centroid with the highest cosine and is
rejected if even that one is too far. Cosines grow with length, for unknown languages
and junk too, so how far is too far is learned by centroid and length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlens.llm.words import slices

DIMENSIONS = 4096
UNDETERMINED = "und"
#: Lengths are told apart by powers of two of the number of different trigrams, which repeats don't raise.
LENGTHS = DIMENSIONS.bit_length()
#: A text is rejected if its cosine is below this share of what all but RARE of the labelled texts like it reach.
SLACK, RARE = 0.8, 0.01
#: So many labelled texts at least say what is usual.
ENOUGH = 20

# Digits, ASCII punctuation and white space all count as one space; letters in lower case.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = 0x20
_FOLD[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Counts of hashed byte trigrams for each text, without those that hold two spaces."""
    import pyarrow.compute as pc

    for part in slices(pc.utf8_lower(texts.cast(pa.large_string()))):
        data = _FOLD[part.data].astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) if len(data) > 2 else np.zeros(0, np.uint32)
        spaces = data == 0x20
        useful = ~(spaces[1:-1] & (spaces[:-2] | spaces[2:])) if len(data) > 2 else np.zeros(0, bool)
        hashed = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
        for first, last in zip(part.offsets[:-1], part.offsets[1:]):
            inside = slice(first, max(first, last - 2))
            yield np.bincount(hashed[inside][useful[inside]], minlength=DIMENSIONS)


class LanguageModel(NamedTuple):
    """Unit centroids (one a row), the language of each, the weight of each dimension and the least cosine by centroid and length."""

    centroids: np.ndarray
    languages: list[str]
    idf: np.ndarray
    least: np.ndarray


def length_classes(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1)).astype(int)


def least_cosines(cosines: np.ndarray, nearest: np.ndarray, lengths: np.ndarray, centroids: int, default: float) -> np.ndarray:
    """The least cosine to accept, by centroid and length, from those of labelled texts.

    Where a centroid has too few texts of a length, shorter ones count too, and then
    those of all centroids; ``default`` holds where these are too few as well.
    """
    def learned(own: np.ndarray, length: int) -> float | None:
        for shortest in range(length, -1, -1):
            like = cosines[own & (lengths >= shortest) & (lengths <= length)]
            if len(like) >= ENOUGH:
                return max(default, SLACK * float(np.quantile(like, RARE)))
        return None

    everywhere = [learned(np.ones(len(cosines), bool), n) or default for n in range(LENGTHS)]
    return np.array([[learned(nearest == j, n) or everywhere[n] for n in range(LENGTHS)]
                     for j in range(centroids)]).reshape(-1, LENGTHS)


def unit_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows of length one (or zero, for texts without trigrams)."""
    weighted = np.log1p(counts, dtype=np.float32)
    weighted *= idf.astype(np.float32)
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)
    return weighted


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of up to ``k`` clusters by cosine; starts from vectors far from each other."""
    chosen = [vectors.sum(axis=0)]
    chosen[0] /= max(np.linalg.norm(chosen[0]), 1e-12)
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == j].sum(axis=0) for j in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def fit_language_model(labelled: DataFrame, key: Column, text: str = "text", lang: str = "lang", sample_docs: int = 4000,
                       clusters: int = 3, min_cosine: float = 0.05) -> LanguageModel:
    """Learn centroids from labelled texts.

    Document frequencies are counted over all labelled rows. Centroids are fitted
    on a sample of about ``sample_docs`` whole texts, divided evenly between the
    languages and chosen by the hash of ``key``; this bounds what reaches the
    driver (8 KB a text). A centroid whose nearest sample texts mostly carry another
    label is dropped, which keeps mislabelled texts from speaking for a language.
    The least cosine is learned from the same sample; ``min_cosine`` is its lower
    bound, and holds for lengths of which the sample has too few texts.
    Rows with a null text or label are left out; without any labelled row the model has no
    centroid and every text is undetermined.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    totals = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}  # one row for each language
    total = sum(totals.values())
    if not total:
        return LanguageModel(np.zeros((0, DIMENSIONS)), [], np.ones(DIMENSIONS), np.zeros((0, LENGTHS)))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(DIMENSIONS, np.int64)
        for batch in batches:
            for counts in trigram_counts(batch.column(0)):
                found += counts > 0
        yield pa.record_batch({"dimension": np.arange(DIMENSIONS), "docs": found})

    seen = (rows.select(text).mapInArrow(frequencies, "dimension long, docs long")
            .groupBy("dimension").agg(F.sum("docs").alias("docs")).collect())  # DIMENSIONS rows
    df = np.zeros(DIMENSIONS)
    df[[r["dimension"] for r in seen]] = [r["docs"] for r in seen]
    idf = np.log((1 + total) / (1 + df)) + 1

    share = sample_docs / len(totals)
    rate = F.lit(0.0)
    for language, n in totals.items():
        rate = F.when(F.col(lang) == language, F.lit(min(1.0, share / n))).otherwise(rate)

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([np.minimum(c, 65535).astype("<u2").tobytes() for c in trigram_counts(texts)], pa.binary())

    sample = (rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < rate * (1 << 20))
              .select(F.col(lang).alias("lang"), packed(text).alias("counts")).toArrow())
    labels = np.array(sample["lang"].to_pylist(), object)
    counts = np.empty((len(labels), DIMENSIONS), "<u2")
    for i, packed_counts in enumerate(sample["counts"]):
        counts[i] = np.frombuffer(packed_counts.as_buffer(), "<u2")
    del sample
    vectors = unit_vectors(counts, idf)
    found = {language: cluster(vectors[labels == language], clusters) for language in sorted(set(labels))}
    centroids = np.concatenate(list(found.values()))
    languages = np.array([language for language, c in found.items() for _ in c], object)
    nearest = (vectors @ centroids.T).argmax(axis=1)
    agree = np.bincount(nearest, labels == languages[nearest], minlength=len(centroids))
    kept = 2 * agree > np.bincount(nearest, minlength=len(centroids))
    centroids, languages = centroids[kept], languages[kept]
    if not len(centroids):
        return LanguageModel(centroids, [], idf, np.zeros((0, LENGTHS)))
    cosines = vectors @ centroids.T
    nearest = cosines.argmax(axis=1)
    # Each text is compared with the others of its centroid, as a new text would be.
    alike, size = np.zeros(len(vectors)), np.zeros(len(vectors))
    for j in range(len(centroids)):
        mine = np.flatnonzero(nearest == j)
        total_of = vectors[mine].sum(axis=0)
        for part in np.array_split(mine, len(mine) // 500 + 1):
            others = total_of - vectors[part]
            size[part] = np.linalg.norm(others, axis=1)
            alike[part] = np.einsum("ij,ij->i", vectors[part], others) / np.maximum(size[part], 1e-12)
    usual = (labels == languages[nearest]) & (size > 1e-3)
    alike = alike[usual]
    least = least_cosines(alike, nearest[usual], length_classes(counts)[usual], len(centroids), min_cosine)
    return LanguageModel(centroids, languages.tolist(), idf, least)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected.

    ``rejected`` is true if the text has no letter or its score is below the
    model's least cosine for that centroid and the text's length. A null text or one without a letter is undetermined
    (``und``, score 0). Only the text is looked at; repeated rows get the same
    answer, and earlier columns called lang_pred, score or rejected are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few vectors for each language

    @F.arrow_udf("struct<lang_pred string, score double, far boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        known, names, scores, far = shared.value, [], [], []
        rows: list[np.ndarray] = []

        def flush() -> None:
            if rows and known.languages:
                counts = np.array(rows)
                cosines = unit_vectors(counts, known.idf) @ known.centroids.T
                best = cosines.argmax(axis=1)
                names.extend(known.languages[j] for j in best)
                scores.extend(np.clip(cosines.max(axis=1), 0, 1).tolist())
                far.extend((cosines.max(axis=1) < known.least[best, length_classes(counts)]).tolist())
            else:
                names.extend([UNDETERMINED] * len(rows))
                scores.extend([0.0] * len(rows))
                far.extend([True] * len(rows))
            rows.clear()

        for counts in trigram_counts(texts):
            rows.append(counts)
            if len(rows) == 256:
                flush()
        flush()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(far, pa.bool_())],
                                          ["lang_pred", "score", "far"])

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_nearest", nearest(text)).withColumn("_lettered", lettered)
    return (found.withColumn("lang_pred", F.when(F.col("_lettered"), F.col("_nearest.lang_pred")).otherwise(UNDETERMINED))
            .withColumn("score", F.when(F.col("_lettered"), F.col("_nearest.score")).otherwise(0.0))
            .withColumn("rejected", ~F.col("_lettered") | F.col("_nearest.far"))
            .drop("_nearest", "_lettered"))
