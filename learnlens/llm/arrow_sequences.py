"""Token ids in Arrow files of equal-length sequences, for training loaders that map files into memory.

Each file is in the Arrow IPC file format, whose footer gives the place of every
record batch. A row is one sequence: ``tokens`` and ``mask`` are fixed-size lists,
so that row k of a batch begins k * length values into its buffer and is read
without parsing or copying. Documents follow each other without gaps and end with
an end id; only the last sequence of a file is filled up, with the mask at false.
``doc_ids`` and ``doc_starts`` name the documents that begin in a sequence.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlens.llm.token_counts import LOOSE_SPACE

BATCH_SEQUENCES = 64
MAX_MEMO = 600_000


class Encoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    Byte-level tokens never continue over a space that follows a word, so a text
    whose white space is single spaces is encoded word by word; any other text,
    and each word seen for the first time, goes to the library as it is.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json.decode())
        self.dtype = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.memo: dict[str, bytes] = {}

    def _library(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.dtype).tobytes() for x in found]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian integers of ``dtype``."""
        if LOOSE_SPACE.search(text):
            return self._library([text])[0]
        if len(self.memo) > MAX_MEMO:
            self.memo.clear()
        first, *words = text.split(" ")
        ids = list(map(self.memo.get, words))
        if None in ids:
            new = list({w for w, x in zip(words, ids) if x is None})
            self.memo.update(zip(new, self._library([f" {w}" for w in new])))
            ids = list(map(self.memo.__getitem__, words))
        return self._library([first])[0] + b"".join(ids)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: bytes) -> Encoder:
    return Encoder(tokenizer_json)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path within it, for a URI or an absolute path."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path).replace("s3a://", "s3://", 1))


class SequenceWriter:
    """Packs documents into sequences and writes them batch by batch."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.dtype, self.written = length, dtype, 0
        values = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length)),
                                 ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32()))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.parts: list[bytes] = []
        self.held = 0
        self.ids: list[int | None] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.ids.append(doc_id)
        self.starts.append(self.held)
        self.parts.append(ids)
        self.held += len(ids) // self.dtype.itemsize
        if self.held >= BATCH_SEQUENCES * self.length:
            self._write(self.held // self.length)

    def _write(self, rows: int) -> None:
        """Write ``rows`` sequences and keep what is left over for the next batch."""
        n = rows * self.length
        values = np.frombuffer(b"".join(self.parts), self.dtype)
        real = min(n, self.held)
        tokens = np.zeros(n, self.dtype)
        tokens[:real] = values[:real]
        starts = np.array(self.starts, np.int64)
        begun = int(np.searchsorted(starts, n))
        bounds = pa.array(np.searchsorted(starts[:begun], np.arange(rows + 1) * self.length), pa.int32())
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(tokens), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(np.arange(n) < real), self.length),
            pa.ListArray.from_arrays(bounds, pa.array(self.ids[:begun], pa.int64())),
            pa.ListArray.from_arrays(bounds, pa.array((starts[:begun] % self.length).astype(np.int32))),
        ], schema=self.schema))
        self.written += real
        self.parts, self.held = [values[real:].tobytes()], self.held - real
        self.ids, self.starts = self.ids[begun:], (starts[begun:] - n).tolist()

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length))
        self.file.close()


def write_sequences(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the ids of every whole text in ascending ``doc_id`` order; returns a row for each file.

    ``folder`` must be new and shared by the cluster. Documents are dealt to files
    by ranges of ``doc_id`` (as many as ``spark.sql.shuffle.partitions``), each
    sorted and written by a task of its own. Rows with a null id come first, rows
    that share an id follow the hash of their text, and a null or empty text is
    just its end id. The result has file_no (in document order), path and
    n_tokens; it is stored beside the files, so that a repeated task leaves at
    most a file that no row names.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())
    target = re.sub("^/", "file:///", folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        number, writer = TaskContext.get().partitionId(), None
        path = f"{target}/sequences/{number:06d}-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for key, words in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if writer is None:
                    store, place = _open(path)
                    store.create_dir(os.path.dirname(place), recursive=True)
                    sink = store.open_output_stream(place)
                    writer = SequenceWriter(sink, encoder.dtype, length)
                writer.add(key, encoder.encode(words.as_py() or "") + end)
        if writer is not None:
            writer.close()
            sink.close()
            yield pa.record_batch({"file_no": [number], "path": [path], "n_tokens": [writer.written]})

    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", F.xxhash64("text")]
    ranged = (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
              .repartitionByRange(files, *order).sortWithinPartitions(*order))
    (ranged.mapInArrow(write, "file_no long, path string, n_tokens long")
     .write.parquet(f"{folder}/files"))
    return spark.read.parquet(f"{folder}/files")


def documents_in(path: str) -> Iterator[tuple[int | None, int, int, int]]:
    """Read a file back: doc_id, place in the file, number of ids and their CRC-32 as 32-bit integers."""
    store, place = _open(path)
    local = isinstance(store, fs.LocalFileSystem)
    with (pa.memory_map(place) if local else store.open_input_file(place)) as source:
        file = pa.ipc.open_file(source)
        at, doc, start, crc = 0, None, None, 0
        for k in range(file.num_record_batches):
            batch = file.get_batch(k)
            length = batch.schema.field("tokens").type.list_size
            tokens = batch["tokens"].flatten().to_numpy()
            real = batch["mask"].flatten().true_count
            row = np.repeat(np.arange(len(batch)), batch["doc_starts"].value_lengths().to_numpy())
            places = row * length + batch["doc_starts"].flatten().to_numpy()
            done = 0
            for key, here in zip(batch["doc_ids"].flatten().to_pylist(), places.tolist()):
                crc = zlib.crc32(tokens[done:here].astype("<u4"), crc)
                if start is not None:
                    yield doc, start, at + here - start, crc
                doc, start, crc, done = key, at + here, 0, here
            crc = zlib.crc32(tokens[done:real].astype("<u4"), crc)
            at += real
        if start is not None:
            yield doc, start, at - start, crc


def read_documents(files: DataFrame) -> DataFrame:
    """A row for each document in the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""
    # A row for each file, each of which holds a range of the documents.
    before = F.coalesce(F.sum("n_tokens").over(
        Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.select("path", before.alias("before"), "file_no")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                rows = list(documents_in(path))
                ids, starts, counts, sums = zip(*rows)
                yield pa.record_batch({
                    "doc_id": pa.array(ids, pa.int64()), "start": pa.array(starts, pa.int64()).cast("int64"),
                    "n_tokens": pa.array(counts, pa.int64()), "ids_crc32": pa.array(sums, pa.int64()),
                    "before": pa.array([first] * len(rows), pa.int64())})

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = placed.repartition(n, "file_no").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long, before long")
    return found.select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
