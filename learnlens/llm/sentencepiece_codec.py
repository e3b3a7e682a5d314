"""SentencePiece ids of whole texts and back, with a forward pass shared by words with a common beginning.

Words carry the mark that stands for the space before them and are encoded apart,
as no piece continues over a mark. So are letters and what follows them, if no piece holds both. The distinct new words of a batch are sorted,
which is a depth-first walk of their trie: the forward results of a prefix are
kept while the words below it are handled.

The models used here are of the BPE kind. Their scores order merges and can't be
summed over a segmentation, so the forward pass scores a step by whether merging
leaves the two pieces apart. Exactly one segmentation of each prefix survives,
the one that merging gives.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.joins import with_computed

MARK = "\u2581"
MARKED_WORD = regex.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Runs of letters and of other characters, for models without pieces that hold both.
MARKED_RUN = regex.compile(rf"{MARK}*[\p{{L}}\p{{M}}]+|{MARK}*[^\p{{L}}\p{{M}}{MARK}]+|{MARK}+")
#: Words, and pairs of pieces, that a worker remembers (some 50 to 80 MB each).
MAX_MEMO = 300_000


class Codec:
    """Encodes and decodes with the pieces of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [library.id_to_piece(i) for i in range(library.vocab_size())]
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(pieces) if library.is_byte(i)}
        if len(self.bytes) != 256:
            raise ValueError("only models with byte fallback are supported")
        hidden = lambda i: library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)
        self.ids = {p: i for i, p in enumerate(pieces) if not hidden(i)}
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("only models whose pieces stay within a word are supported")
        self.unit = MARKED_RUN if all(len(MARKED_RUN.findall(p)) == 1 for p in self.ids) else MARKED_WORD
        self.scores = {p: library.get_score(i) for p, i in self.ids.items()}
        # Every ending of a piece, with the piece that it is or "", for finding the pieces that end at a place.
        whole = {p: p for p in self.ids}
        self.endings = {p[i:]: whole.get(p[i:], "") for p in self.ids for i in range(len(p))}
        self.raw = [b"" if hidden(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
        for b, i in self.bytes.items():
            self.raw[i] = bytes([b])
        self.apart: dict[tuple[str, str], bool] = {}
        self.memo: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Pieces of a short string, by merging the best-scored pair until none is left."""
        parts, score = list(text), self.scores.get
        pairs = [score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
        while pairs and (best := max(pairs)) != -np.inf:
            at = pairs.index(best)  # the first of equals
            parts[at] += parts.pop(at + 1)
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], -np.inf)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], -np.inf)
        return parts

    def stay_apart(self, a: str, b: str) -> bool:
        """Whether merging leaves two adjacent pieces as they are."""
        if len(self.apart) > MAX_MEMO:
            self.apart.clear()
        known = self.apart[a, b] = self.merge(a + b) == [a, b]
        return known

    def learn(self, words: set[str]) -> None:
        """Encode distinct marked words into the memo, in the order of a walk through their trie."""
        forward: list[tuple[str, int]] = [("", 0)]  # for each prefix its last piece and where that begins
        before, endings, apart = "", self.endings, self.apart.get
        for word in sorted(words):
            del forward[len(commonprefix((before, word))) + 1:]
            for end in range(len(forward), len(word) + 1):
                start, found = end - 1, []
                while start >= 0 and (piece := endings.get(word[start:end])) is not None:
                    if piece:
                        found.append((piece, start))
                    start -= 1
                if not found or found[0][1] != end - 1:
                    found.insert(0, (word[end - 1], end - 1))  # a character that only bytes can stand for
                for step in reversed(found):
                    if step[1]:
                        last = forward[step[1]][0]
                        known = apart((last, step[0]))
                        if not (self.stay_apart(last, step[0]) if known is None else known):
                            continue
                    forward.append(step)
                    break
            ids: list[int] = []
            at = len(word)
            while at:
                piece, at = forward[at]
                known = self.ids.get(piece)
                ids += [known] if known is not None else [self.bytes[b] for b in reversed(piece.encode())]
            self.memo[word] = np.array(ids[::-1], "<i4").tobytes()
            before = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit integers."""
        if len(self.memo) > MAX_MEMO:
            self.memo.clear()
        marked = [self.unit.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        self.learn({w for words in marked for w in words if w not in self.memo})
        return [b"".join(map(self.memo.__getitem__, words)) for words in marked]

    def forget(self) -> None:
        """Let go of all words and pairs, so that a waiting worker holds little memory."""
        self.memo, self.apart = {}, {}
        pa.default_memory_pool().release_unused()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of ids, without the space that encoding puts first."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _shared(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", name: str = "piece_ids") -> DataFrame:
    """Add the ids of each whole text as an array, as the model's library gives them without begin or end ids.

    A null text gives null, an empty one an empty array. Repeated rows are encoded
    alike; other columns stay, but one called ``name`` is replaced. The model (a
    few MB) is read on the driver and sent to the tasks.
    """
    model = _shared(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec, out = _codec(model.value), []
        for at in range(0, len(texts), 256):  # words are shared by the texts of a block; only its ids are held as such
            out += codec.encode([t or "" for t in texts[at:at + 256].to_pylist()])
        codec.forget()
        bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in out])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(out), "<i4")),
                                        mask=texts.is_null())

    return with_computed(docs.drop(name), name, encode(F.col(text)))


def decode_pieces(encoded: DataFrame, model_file: str, ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """Add the text that arrays of ids stand for; null gives null.

    Decoding gives back the encoded text, except that a literal mark (U+2581)
    comes back as a space.
    """
    model = _shared(encoded, model_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(model.value)
        return pa.array([None if not x.is_valid else codec.decode(x.values.to_numpy()) for x in lists], pa.string())

    return encoded.withColumn(name, decode(F.col(ids)))
