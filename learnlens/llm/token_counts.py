"""Token counts of whole texts by a transducer compiled from a byte-level BPE tokenizer.

Byte-pair encoding is deterministic, so the number of tokens of a piece of text
can be read off a finite-state machine: each state knows the last tokens of the
encodings of the most recent prefixes, and each transition on a byte carries the
change in the number of tokens. States are built when a text first reaches them
and kept for the life of the worker.

Long texts are cut into chunks. A chunk's state map says what the chunk does to
any state it may be entered in: the text before its first certain token boundary
still depends on what came before, the count behind that boundary doesn't, and
the text after its last boundary is left open. Such maps compose associatively,
so that the chunks of a text are reduced in a tree.
"""

from __future__ import annotations

import json
from functools import lru_cache, reduce
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The published split pattern of byte-level BPE vocabularies of this family.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A token never continues over this place: white space after something else.
BOUNDARY = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")
#: Where cutting at single spaces would tear a run of white space.
LOOSE_SPACE = regex.compile(r" (?:\p{White_Space}|$)")
CHUNK_CHARS = 1_000_000
MAX_MEMO = 1_000_000
MAX_STATES = 400_000


def byte_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte, as letter -> byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts tokens byte by byte; see the module's description."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        model, pre = spec["model"], spec["pre_tokenizer"]
        if model["type"] != "BPE" or pre["type"] != "ByteLevel" or pre["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        self.tokens = {raw(t) for t in model["vocab"] if all(c in letters for c in t)}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(pairs)}
        self.prefixes = {t[:i] for t in self.tokens for i in range(len(t))}
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        """Forget all states and words; they are built again when needed."""
        # A state is the suffix that may grow into a token, and for each place in it where a
        # token may have begun: the place, the last token before it, the count there less the count now.
        self.states: dict[tuple, int] = {}
        self.keys: list[tuple] = []
        self.moves: list[dict[int, tuple[int, int]]] = []
        self.start = self.state((b"", ((0, None, 0),)))
        self.memo: dict[str, int] = {}
        self.spaced: dict[str, int] = {}

    def state(self, key: tuple) -> int:
        if key not in self.states:
            self.states[key] = len(self.keys)
            self.keys.append(key)
            self.moves.append({})
        return self.states[key]

    def encode(self, word: bytes) -> list[bytes]:
        """Plain byte-pair encoding of a short string, by merging the best pair until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(p, 1 << 60), i) for i, p in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def stay_apart(self, a: bytes, b: bytes) -> bool:
        """Whether two tokens side by side are left as they are."""
        if (a, b) not in self.pairs:
            if len(self.pairs) > 2 * MAX_STATES:
                self.pairs.clear()
            self.pairs[a, b] = self.encode(a + b) == [a, b]
        return self.pairs[a, b]

    def move(self, state: int, byte: int) -> tuple[int, int]:
        """Add a transition: the next state and the change in the number of tokens."""
        suffix, ends = self.keys[state]
        suffix += bytes([byte])
        for i, last, count in ends:
            token = suffix[i:]
            if token in self.tokens and (last is None or self.stay_apart(last, token)):
                break
        else:
            raise ValueError(f"no token of the vocabulary ends {suffix!r}")
        change = count + 1
        ends = [x for x in (*ends, (len(suffix), token, change)) if suffix[x[0]:] in self.prefixes]
        keep = ends[0][0]
        step = self.state((suffix[keep:], tuple((i - keep, t, n - change) for i, t, n in ends))), change
        self.moves[state][byte] = step
        return step

    def run(self, word: str) -> int:
        """Tokens of a text that begins and ends at token boundaries and is not cut further."""
        total = 0
        moves = self.moves
        for part in SPLIT.findall(word):
            state = self.start
            for byte in part.encode():
                state, change = moves[state].get(byte) or self.move(state, byte)
                total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a text that begins and ends at token boundaries."""
        if len(self.keys) > MAX_STATES or len(self.memo) + len(self.spaced) > MAX_MEMO:
            self.clear()
        if LOOSE_SPACE.search(text):
            return self._sum(self.memo, "", SPLIT.findall(text))
        first, *words = text.split(" ")
        return self._sum(self.memo, "", [first]) + self._sum(self.spaced, " ", words)

    def _sum(self, memo: dict[str, int], mark: str, words: list[str]) -> int:
        counts = list(map(memo.get, words))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    word = words[i]
                    counts[i] = memo[word] = self.run(mark + word)
        return sum(counts)


class ChunkMap(NamedTuple):
    """What a chunk does to any state: ``head`` continues what came before, ``tail`` is left open.

    ``count`` is None for a chunk without a boundary, which is all head.
    """

    head: str
    count: int | None
    tail: str


def chunk_map(machine: Transducer, chunk: str) -> ChunkMap:
    """The state map of one chunk."""
    first = BOUNDARY.search(chunk)
    if not first:
        return ChunkMap(chunk, None, "")
    end = len(chunk)
    while end > first.end() and not BOUNDARY.match(chunk, end - 1):
        end -= 1
    last = max(first.end(), end - 1)
    return ChunkMap(chunk[:first.end()], machine.count(chunk[first.end():last]), chunk[last:])


def compose(machine: Transducer, a: ChunkMap, b: ChunkMap) -> ChunkMap:
    """The state map of two adjacent chunks or runs of chunks."""
    if b.count is None:
        return ChunkMap(a.head + b.head, None, "") if a.count is None else ChunkMap(a.head, a.count, a.tail + b.head)
    if a.count is None:
        return ChunkMap(a.head + b.head, b.count, b.tail)
    return ChunkMap(a.head, a.count + machine.count(a.tail + b.head) + b.count, b.tail)


def count_tokens(machine: Transducer, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
    """Tokens of a whole text; special tokens written in it count as one each."""
    parts = machine.special.split(text) if machine.special else [text]
    total = len(parts) - 1
    for part in parts:
        if len(part) <= chunk_chars:
            total += machine.count(part)
            continue
        maps = [chunk_map(machine, part[i:i + chunk_chars]) for i in range(0, len(part), chunk_chars)]
        while len(maps) > 1:
            maps = [reduce(lambda a, b: compose(machine, a, b), maps[i:i + 2]) for i in range(0, len(maps), 2)]
        total += machine.count(maps[0].head) + (maps[0].count or 0) + machine.count(maps[0].tail)
    return total


@lru_cache(maxsize=2)
def _compiled(tokenizer_json: bytes) -> Transducer:
    return Transducer(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text, without begin, end or padding tokens.

    ``tokenizer_file`` is a byte-level BPE ``tokenizer.json`` on the driver; it is
    sent to the tasks (a few MB). A null text counts as empty and has 0 tokens;
    repeated rows are counted alike; other columns stay as they are, but a
    column called ``name`` is replaced.
    """
    with open(tokenizer_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        machine = _compiled(model.value)
        return pa.array([count_tokens(machine, t.as_py() or "") for t in texts], pa.int64())

    return docs.withColumn(name, n_tokens(F.col(text)))
