"""BPE encoding with a priority queue of merges, and decoding by joining token strings.

The symbols of a word form a doubly linked list.  A queue holds every adjacent pair that has
a merge, ordered by merge rank and then by position.  Taking the first entry joins its pair
and offers the two new neighbouring pairs; an entry whose pair has changed meanwhile is stale
and skipped.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from heapq import heapify, heappop, heappush
from itertools import pairwise

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarry.llm.rows import Remember, map_texts, tokenizer_path
from quarry.llm.token_counts import byte_letters

#: Pieces and words that one Python worker remembers (about 200 bytes each).
PIECES, WORDS = 300_000, 600_000
#: The vocabulary's own rule for finding words, for ASCII; blanks between them are dropped.
_WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[a-z]+|[0-9]|[^\t-\r a-z0-9]+")
_LATIN_WORDS = regex.compile(r"'(?:[stmd]|re|ve|ll)|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class BpeCodec:
    """Encoder and decoder for a lower-casing word-end vocabulary (a tokenizers file's text)."""

    def __init__(self, vocabulary: str):
        #: For the library's Unicode tables, which decide what a letter is and its lower case.
        self.tables = Tokenizer.from_str(vocabulary)
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, self.end = model["vocab"], model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        # A pair of ids is one number (both are below 2**16), and so is an entry of the queue.
        self.ranks = {ids[a] << 16 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a.removesuffix(self.end) + b] for a, b in pairs]
        letters = byte_letters()
        self.bytes = {letter: b for b, letter in letters.items()}
        self.inner = [ids[letters[b]] for b in range(256)]
        self.last = [ids[letters[b] + self.end] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.strings = {i: s for s, i in ids.items()} | {i: s for s, i in self.special.items()}
        self.pieces = Remember(self._piece, PIECES)
        self.words = Remember(lambda word: array("I", self.word(word)).tobytes(), WORDS)

    def word(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        rank_of, size = self.ranks.get, len(word)
        symbols = [*map(self.inner.__getitem__, word[:-1]), self.last[word[-1]]]
        queue = [rank << 32 | i for i, (a, b) in enumerate(pairwise(symbols)) if (rank := rank_of(a << 16 | b)) is not None]
        if not queue:
            return symbols
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, i = entry >> 32, entry & 0xFFFFFFFF
            j = after[i]
            if j >= size or symbols[i] < 0 or rank_of(symbols[i] << 16 | symbols[j]) != rank:
                continue  # stale
            joined = symbols[i] = self.joined[rank]
            symbols[j] = -1
            k = after[i] = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of(joined << 16 | symbols[k])) is not None:
                    heappush(queue, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(symbols[h] << 16 | joined)) is not None:
                heappush(queue, rank << 32 | h)
        return [s for s in symbols if s >= 0]

    def _piece(self, piece: str) -> bytes:
        """Ids of a blank-delimited piece, as the bytes of an array."""
        if piece.isascii():
            words = [w.encode() for w in _WORDS.findall(piece.lower())]
        elif max(piece) < "\u0250":  # Latin letters, on which all Unicode tables agree
            words = [w.encode() for w in _LATIN_WORDS.findall(piece.lower())]
        else:
            plain = self.tables.normalizer.normalize_str(piece)
            words = [bytes(map(self.bytes.__getitem__, w)) for w, _ in self.tables.pre_tokenizer.pre_tokenize_str(plain)]
        return b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> array:
        """Token ids of a whole text; special strings inside it become their own ids."""
        ids = array("I")
        for i, part in enumerate(self.split.split(text) if "<" in text else [text]):
            if i % 2:
                ids.append(self.special[part])
            else:
                ids.frombytes(b"".join(map(self.pieces.__getitem__, part.split(" "))))
        return ids

    def decode(self, ids: array) -> str:
        """The vocabulary strings of the ids, one blank between them."""
        return " ".join(map(self.strings.__getitem__, ids))


def _codec(docs: DataFrame, vocabulary_file: str | None):
    with open(vocabulary_file or tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: BpeCodec(shared.value)


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids)`` for every row, repeats included; a null text has no ids."""
    make = _codec(docs, vocabulary_file)

    def start():
        codec = make()

        def work(value: str) -> tuple:
            ids = codec.encode(value)
            return len(ids), ids

        return work

    return map_texts(docs, start, {"n_tokens": "long", "ids": "array<int>"}, key, text)


def round_trip_digests(docs: DataFrame, vocabulary_file: str | None = None,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_tokens, ids_sha256, decoded_sha256)``: each text encoded and decoded again.

    The ids are digested as little-endian unsigned 32-bit integers, the decoded text as
    UTF-8.  A null text is treated as empty; an empty table gives no rows.
    """
    make = _codec(docs, vocabulary_file)

    def start():
        codec = make()

        def work(value: str) -> tuple:
            ids = codec.encode(value)
            raw = array("I", ids)
            if array("H", [1]).tobytes() != b"\x01\x00":
                raw.byteswap()
            return (len(ids), hashlib.sha256(raw.tobytes()).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest())

        return work

    return map_texts(docs, start, {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}, key, text)
