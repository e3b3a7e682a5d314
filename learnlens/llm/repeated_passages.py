"""Removes passages that an earlier document holds, by hashes of sampled anchors and then by the text around them.

A passage counts as repeated if WIDTH bytes of it also start in a document with a
smaller id. Sorting every position of the corpus by ever longer prefixes (prefix
doubling) would move many times the corpus in each round. As only one width counts, two
rounds of hashes do instead: the first ranks one position of each
window: of the 20-byte strings in it, the one with the least hash. Equal windows
choose the same. Windows that share this anchor form runs, and a run is ranked as
a whole. Only where an anchor's string isn't unique and its runs differ is the text
of a run compared window by window, which settles what begins or ends there.

Documents are kept in compressed packs. Each pack asks about its anchors range by
range of their hashes, and is told of each only whether it repeats: a bit in place of a row.
The first document of each rank keeps its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from learnlens.llm.words import BASE, BYTE_HASHES, INVERSE, Slice, mix, powers, slices
from learnlens.session import cut_lineage

WIDTH, ANCHOR = 50, 20
#: Text bytes of a pack, and text bytes for which there is a range of anchor hashes. A range is judged in one piece.
PACK_BYTES, RANGE_BYTES = 4_000_000, 8_000_000
#: Bits of an anchor's hash that are compared.
ANCHOR_BITS = 40


class Hasher:
    """Hashes of any byte ranges of a slice."""

    def __init__(self, part: Slice):
        self.total = np.zeros(len(part.data) + 1, np.uint64)
        np.cumsum(BYTE_HASHES[part.data] * powers(BASE, len(part.data)), out=self.total[1:])
        self.back = powers(INVERSE, len(part.data) + 1)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.back[start])


def anchor_runs(part: Slice) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with the same anchor: row, rank of the anchor, rank of the run, first window and their number."""
    n = len(part.data) - WIDTH + 1
    if n <= 0:
        return
    ranks = Hasher(part)
    at = np.arange(len(part.data) - ANCHOR + 1)
    least = ranks(at, at + ANCHOR) >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)
    span, reach = WIDTH - ANCHOR + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    anchor = np.minimum(least[:n], least[span - reach:span - reach + n]) & np.uint64(0xFFFFFFFF)
    row = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[:n]
    fits = np.arange(n) + WIDTH <= part.offsets[row + 1]
    new = fits & np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]
    first = np.flatnonzero(new)
    last = np.flatnonzero(fits & np.r_[new[1:] | ~fits[1:], True])
    place = anchor[first].astype(np.int64)
    whole = mix(ranks(first, last + WIDTH) + (place - first).astype(np.uint64) + (last - first << 8).astype(np.uint64))
    yield row[first], ranks(place, place + ANCHOR), whole, first - part.offsets[row[first]], last - first + 1


def squeeze(*columns: np.ndarray) -> bytes:
    """64-bit columns of equal length, compressed. Bytes of the same place lie together, so that small numbers take little."""
    return pa.compress(b"".join(c.view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns), "zstd", asbytes=True)


def unsqueeze(data: bytes, n: int, columns: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n * columns, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, n).transpose(0, 2, 1)).view(np.int64)[:, :, 0]


def steps(values: np.ndarray) -> np.ndarray:
    return np.diff(values.astype(np.int64), prepend=np.int64(0))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row of sorted columns differs from the one before it."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return new


def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first, first + 1, ... for ``n`` numbers each."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


class Pack:
    """The documents of a pack and the runs of windows in them, each different run once with its first document."""

    def __init__(self, stored: bytes, ranges: int):
        self.docs = pa.ipc.open_stream(stored).read_next_batch()
        texts, doc = self.docs["text"], pc.fill_null(self.docs["doc"], (1 << 63) - 1).to_numpy()
        self.text = next(slices(texts, size=1 << 62))
        # Anchors have the least hashes of their windows, so these are mixed again to fill all ranges evenly.
        found = [(row.astype(np.uint64) + np.uint64(part.first), mix(anchor) >> np.uint64(64 - ANCHOR_BITS), *rest)
                 for part in slices(texts) for row, anchor, *rest in anchor_runs(part)]
        row, anchor, run, first, windows = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.uint64)] * 5
        row = row.astype(np.int64)
        order = np.lexsort((doc[row], run, anchor))
        self.row, self.windows = row[order], windows[order].astype(np.int64)
        self.first = self.text.offsets[self.row] + first[order].astype(np.int64)
        self.doc, anchor, run = doc[self.row], anchor[order], run[order]
        new = changes(anchor, run)
        self.lead, self.of = np.flatnonzero(new), np.cumsum(new) - 1
        self.anchor, self.run = anchor[self.lead], run[self.lead]
        self.edges = (np.arange(ranges + 1, dtype=np.uint64) << np.uint64(ANCHOR_BITS)) // np.uint64(ranges)

    def by_range(self, chosen: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The chosen ones of the different runs, for each range of anchors that has any."""
        bounds = np.searchsorted(self.anchor[chosen], self.edges)
        for k in np.flatnonzero(np.diff(bounds)).tolist():
            yield k, chosen[bounds[k]:bounds[k + 1]]

    def ask_runs(self) -> Iterator[tuple[int, int, bytes]]:
        for k, some in self.by_range(np.arange(len(self.lead))):
            yield k, len(some), squeeze(steps(self.anchor[some]), self.run[some], steps(self.doc[self.lead[some]]))

    def hear_runs(self, answers: pa.Scalar) -> None:
        """Take in which runs are repeated, and which are open."""
        self.repeated, self.open = np.zeros((2, len(self.lead)), bool)
        told = heard(answers)
        for k, some in self.by_range(np.arange(len(self.lead))):
            self.repeated[some], self.open[some] = np.unpackbits(told[k], count=2 * len(some)).reshape(2, -1)

    def ask_windows(self) -> Iterator[tuple[int, int, bytes]]:
        for k, some in self.by_range(np.flatnonzero(self.open)):
            at = self.lead[some]
            text = self.text.data[spread(self.first[at], self.windows[at] + WIDTH - 1)]
            numbers = squeeze(steps(self.doc[at]), self.windows[at])
            yield k, len(some), b"".join([len(numbers).to_bytes(8, "little"), len(text).to_bytes(8, "little"), numbers,
                                          pa.compress(text.tobytes(), "zstd", asbytes=True)])

    def repeats(self, answers: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        """First byte and number of windows of all repeated stretches."""
        told = heard(answers)
        again = self.doc > self.doc[self.lead][self.of]
        whole = again | self.repeated[self.of]
        n = np.where(self.open, self.windows[self.lead], 0)
        bits = [np.unpackbits(told[k], count=n[some].sum()) for k, some in self.by_range(np.flatnonzero(self.open))]
        bits = np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)
        part = np.flatnonzero(self.open[self.of] & ~whole)
        single = spread(self.first[part], self.windows[part])[bits[spread((np.cumsum(n) - n)[self.of[part]], self.windows[part])]]
        return np.r_[self.first[whole], single], np.r_[self.windows[whole], np.ones(len(single), np.int64)]


def heard(answers: pa.Scalar) -> dict[int, np.ndarray]:
    return {x["range"]: np.frombuffer(x["answer"], np.uint8) for x in answers.as_py() or []}


def pack_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Store documents in compressed packs of about PACK_BYTES of text."""
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(batch):
            begun = int(total[first - 1]) if first else 0
            last = max(first + 1, int(np.searchsorted(total, begun + PACK_BYTES, side="right")))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(batch.slice(first, last - first))
            yield pa.record_batch({"pack": [number], "size": [int(total[last - 1]) - begun], "docs": [sink.getvalue().to_pybytes()]})
            first, number = last, number + 1


def judged(first: np.ndarray, doc: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether an earlier document has the same; ``first`` marks where something new begins in the given order."""
    out = np.zeros(len(doc), bool)
    sorted_docs = doc[order]
    out[order] = sorted_docs > sorted_docs[first][np.cumsum(first) - 1]
    return out


def answer(asked: pa.Table, bits: list[np.ndarray]) -> pa.Table:
    return pa.table({"pack": asked["pack"], "range": asked["range"], "answer": pa.array([np.packbits(b).tobytes() for b in bits], pa.binary())})


def judge_runs(asked: pa.Table) -> pa.Table:
    """Tell packs which runs an earlier document has, and which others share their anchor with a different run of another document."""
    counts = asked["n"].to_numpy()
    parts = [unsqueeze(x.as_py(), n, 3) for x, n in zip(asked["found"], counts.tolist())]
    anchor, run, doc = (np.concatenate(x) for x in zip(*((np.cumsum(a), r, np.cumsum(d)) for a, r, d in parts)))
    order = np.lexsort((doc, run, anchor))
    new = changes(anchor[order], run[order])
    repeated = judged(new, doc, order)
    group = changes(anchor[order])
    begin = np.flatnonzero(group)
    mixed = np.minimum.reduceat(doc[order], begin) != np.maximum.reduceat(np.where(new, doc[order], np.iinfo(np.int64).min), begin)
    still_open = np.zeros(len(doc), bool)
    still_open[order] = mixed[np.cumsum(group) - 1]
    still_open &= ~repeated
    ends = np.cumsum(counts)[:-1]
    return answer(asked, [np.r_[a, b] for a, b in zip(np.split(repeated, ends), np.split(still_open, ends))])


def judge_windows(asked: pa.Table) -> pa.Table:
    """Tell packs which windows of their open runs an earlier document has."""
    ranks, docs = [], []
    for x, n in zip(asked["found"], asked["n"].to_pylist()):
        x = x.as_py()
        numbers, size = (int.from_bytes(x[k:k + 8], "little") for k in (0, 8))
        doc, windows = unsqueeze(x[16:16 + numbers], n, 2)
        text = np.frombuffer(pa.decompress(x[16 + numbers:], size, "zstd", asbytes=True), np.uint8)
        long = windows + WIDTH - 1
        at = spread(np.cumsum(long) - long, windows)
        ranks.append(Hasher(Slice(0, text, np.array([0, size])))(at, at + WIDTH))
        docs.append(np.repeat(np.cumsum(doc), windows))
    rank, doc = np.concatenate(ranks), np.concatenate(docs)
    order = np.lexsort((doc, rank))
    return answer(asked, np.split(judged(changes(rank[order]), doc, order), np.cumsum([len(r) for r in ranks])[:-1]))


def find_repeated_passages(docs: DataFrame) -> DataFrame:
    """Packs of the documents (columns doc, text and any others) with what is repeated in them: docs, ranges, runs and windows."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packs = cut_lineage(docs.mapInArrow(pack_up, "pack long, size long, docs binary"))
    ranges = 1 + (packs.agg(F.sum("size")).first()[0] or 0) // RANGE_BYTES
    # All joins below read this one shuffle of the packs, from memory as far as they fit there.
    dealt = packs.select("pack", "docs", F.lit(ranges).alias("ranges")).repartition(parts, "pack").persist(StorageLevel.MEMORY_ONLY)

    def settle(known: DataFrame, ask: Callable[[Pack, dict], Iterator[tuple[int, int, bytes]]], judge: Callable[[pa.Table], pa.Table], name: str) -> DataFrame:
        def questions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(len(batch)):
                    row = {c: batch[c][k] for c in batch.schema.names}
                    asked = list(ask(Pack(row["docs"].as_py(), ranges), row))
                    if asked:
                        number, n, found = zip(*asked)
                        yield pa.record_batch({"pack": [row["pack"].as_py()] * len(n), "range": pa.array(number, pa.int32()),
                                               "n": pa.array(n, pa.int64()), "found": pa.array(found, pa.binary())})

        told = (known.mapInArrow(questions, "pack long, range int, n long, found binary")
                .groupBy("range").applyInArrow(judge, "pack long, range int, answer binary"))
        told = cut_lineage(told.groupBy("pack").agg(F.collect_list(F.struct("range", "answer")).alias(name)))
        return known.join(told.hint("shuffle_hash"), "pack", "left")

    def ask_windows(pack: Pack, row: dict) -> Iterator[tuple[int, int, bytes]]:
        pack.hear_runs(row["runs"])
        return pack.ask_windows()

    known = settle(dealt, lambda pack, row: pack.ask_runs(), judge_runs, "runs")
    return settle(known, ask_windows, judge_windows, "windows")


def cut(pack: Pack, windows: pa.Scalar) -> dict[str, pa.Array]:
    """Cut out repeated stretches. A character of which a part is left is dropped from the text, not from its hash."""
    data, offsets = pack.text.data, pack.text.offsets
    first, n = pack.repeats(windows)
    depth = np.bincount(first, minlength=len(data) + 1) - np.bincount(first + n + WIDTH - 1, minlength=len(data) + 1)
    gone = np.cumsum(depth[:-1]) > 0
    begun = gone.copy()
    begun[1:] &= ~gone[:-1]
    inner = offsets[offsets < len(data)]
    begun[inner] = gone[inner]
    removed, spans = (np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, begun))
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
    return {"text": pa.array([x.decode(errors="ignore") for x in kept], pa.string()), "n_bytes": pa.array(np.diff(offsets), pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())}


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the passages of WIDTH or more bytes that an earlier one holds.

    Adds n_bytes, n_removed (bytes), n_spans (removed stretches) and kept_sha256 (of
    the remaining bytes), and replaces the text. Overlapping passages count, and all are
    judged on the input. Null texts count as empty. Rows with the same id aren't
    earlier than each other and keep what they share; rows with a null id come last.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    keyed = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1)).alias("doc"), F.col(text).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.drop(text, *added).columns]).alias("rest"))
    found = find_repeated_passages(keyed)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, ranges, runs, windows in zip(*(batch[c] for c in ("docs", "ranges", "runs", "windows"))):
                pack = Pack(stored.as_py(), ranges.as_py())
                pack.hear_runs(runs)
                yield pa.record_batch({"rest": pack.docs["rest"], **cut(pack, windows)})

    numbers = [StructField(c, LongType()) for c in added[:3]]
    done = found.mapInArrow(finish, StructType([keyed.schema["rest"], StructField("text", StringType()), *numbers,
                                                StructField("kept_sha256", StringType())]))
    own = {text: "text"} | {c: c for c in added}
    order = [*docs.columns, *(c for c in added if c not in docs.columns)]
    return done.select(*[F.col(own[c]).alias(c) if c in own else F.col(f"rest.`{c}`") for c in order])
