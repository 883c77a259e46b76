"""Token counts of a byte-level BPE vocabulary by compiled finite-state transducers.

The tokens of a growing word prefix follow a simple law: the last token of a prefix is the
one suffix that is a token and that BPE leaves standing beside the last token of what comes
before it.  A state therefore needs only the last tokens at those earlier positions from
which a longer token could still start.  States and transitions are compiled when a text
first needs them, and each transition is annotated with the change in the number of tokens.

A blank after a non-blank character always starts a new word piece, so it resets the
transducer.  A chunk of text is summarised by a map from the state at its start to the state
at its end: the text before its first reset (whose count depends on the state before it),
the tokens between its resets and the text after the last one.  These maps compose
associatively, so any tree of neighbouring chunks gives the same total.
"""

from __future__ import annotations

import json
import math
import re
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import Remember, map_texts, tokenizer_path

#: Characters of Unicode's White_Space property.
BLANKS = "\t-\r \x85\xa0  -     　"
_RESET = re.compile(f"(?<=[^{BLANKS}]) ")
_NO_RESET = re.compile(f"[{BLANKS}] ")
#: The vocabulary's own rule for cutting a text into words.
_WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class CountingTransducer:
    """Deterministic transducer from the bytes of a word to its number of BPE tokens."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], max_states: int = 200_000):
        self.vocabulary, self.max_states = vocabulary, max_states
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.parts = {a + b: (rank, a, b) for rank, (a, b) in enumerate(merges)}
        self.open = {token[:i] for token in vocabulary for i in range(1, len(token))}
        self.left_edge = Remember(lambda token: self._edge(token, 1))
        self.right_edge = Remember(lambda token: self._edge(token, 2))
        self.whole = Remember(self._whole)
        self._reset()

    def _reset(self) -> None:
        # A state lists (text since a position, last token before it, tokens before it less
        # the tokens so far), from the farthest position to the current one.
        start = ((b"", b"", 0),)
        self.states, self.numbers, self.steps = [start], {start: 0}, {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The symbols at one edge of a token while it is built, each with the rank of the
        merge that takes it up."""
        found, taken = [(token, math.inf)], self.parts.get(token)
        while taken:
            found.append((taken[side], taken[0]))
            taken = self.parts.get(taken[side])
        return found[::-1]

    def _whole(self, token: bytes) -> bool:
        """Whether BPE encodes the token's own text as this one token."""
        parts = [bytes([b]) for b in token]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, math.inf), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == math.inf:
                return False
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return True

    def _beside(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves two neighbouring tokens apart: no merge across their border
        comes before the merges that take up the symbols on its two sides."""
        if not left:
            return True
        ends, starts, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            rank = self.ranks.get((a, b))
            if rank is not None and rank < a_taken and rank <= b_taken:
                return False
            if a_taken <= b_taken:
                if a_taken == math.inf:
                    return True
                i += 1
            else:
                j += 1

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        letter, grown, last = bytes([byte]), [], None
        for text, before, tokens in self.states[state]:
            text += letter
            if last is None and text in self.vocabulary and self.whole[text] and self._beside(before, text):
                last, change = text, tokens + 1
            if text in self.open:
                grown.append((text, before, tokens))
        reached = (*((t, b, n - change) for t, b, n in grown), (b"", last, 0))
        number = self.numbers.get(reached)
        if number is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
        step = self.steps[state << 8 | byte] = number, change
        return step

    def count(self, word: bytes) -> int:
        if len(self.states) > self.max_states:
            self._reset()
        state = total = 0
        steps = self.steps
        for byte in word:
            step = steps.get(state << 8 | byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the transducer; without a reset ``count`` is null."""

    head: str
    count: int | None = None
    tail: str = ""


class TokenCounter:
    """Counts the tokens of whole texts; ``vocabulary`` is the text of a tokenizers file."""

    def __init__(self, vocabulary: str, chunk: int = 1 << 16):
        spec = json.loads(vocabulary)
        to_byte = {letter: byte for byte, letter in byte_letters().items()}
        raw = lambda token: bytes(map(to_byte.__getitem__, token))
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        tokens = {raw(t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.transducer = CountingTransducer(tokens, [(raw(a), raw(b)) for a, b in pairs])
        self.after_blank = Remember(lambda piece: self._words(" " + piece))
        self.chunk = chunk

    def _words(self, text: str) -> int:
        return sum(self.transducer.count(w.encode()) for w in _WORDS.findall(text))

    def _pieces(self, text: str) -> list[str]:
        return _RESET.split(text) if _NO_RESET.search(text) else text.split(" ")

    def summary(self, chunk: str) -> ChunkMap:
        head, *rest = self._pieces(chunk)
        if not rest:
            return ChunkMap(head)
        tail = rest.pop()
        return ChunkMap(head, sum(map(self.after_blank.__getitem__, rest)), " " + tail)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        if a.count is None:
            return ChunkMap(a.head + b.head, b.count, b.tail)
        if b.count is None:
            return ChunkMap(a.head, a.count, a.tail + b.head)
        return ChunkMap(a.head, a.count + self._closed(a.tail + b.head) + b.count, b.tail)

    def _closed(self, text: str) -> int:
        head, *rest = self._pieces(text)
        return self._words(head) + sum(map(self.after_blank.__getitem__, rest))

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        maps = [self.summary(text[i:i + self.chunk]) for i in range(0, len(text), self.chunk)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self._closed(maps[0].head) + (maps[0].count or 0) + self._closed(maps[0].tail) if maps else 0


def count_tokens(docs: DataFrame, vocabulary_file: str | None = None, limit: int = 1024,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_bytes, n_tokens, over_limit)`` for every row, repeats included.

    A null text counts as empty: 0 bytes and 0 tokens.  An empty table gives no rows.
    Special strings inside a text count as one token each.
    """
    with open(vocabulary_file or tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        counter = TokenCounter(shared.value)
        return lambda value: (len(value.encode()), counter.count(value))

    counted = map_texts(docs, start, {"n_bytes": "long", "n_tokens": "long"}, key, text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
