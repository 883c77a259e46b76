"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A word's
probability is the sum over all ways to cut it into pieces, which a forward pass over its
positions computes; texts are scored by the product over their words.  The probabilities are
fitted by expectation maximisation on labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.rows import REMEMBERED, crc_fold, map_texts, tokenizer_path

UNKNOWN = "und"
#: Labelled documents per language that the model is fitted on at most, by hash order.
SAMPLE = 250
_WORDS = re.compile(r"[^\W\d_]+")
#: Longer words are scored in blocks of this many letters, which keeps products above zero.
_LONGEST = 30


def words_of(text: str) -> list[str]:
    """Lower-case words of the text, each with the vocabulary's mark for a word's start."""
    found = _WORDS.findall(text.lower())
    if found and max(map(len, found)) > _LONGEST:
        return [("▁" if not i else "") + w[i:i + _LONGEST] for w in found for i in range(0, len(w), _LONGEST)]
    return ["▁" + w for w in found]


class Lattice:
    """All pieces that fit into the given words, grouped by the position where they end."""

    def __init__(self, words: list[str], pieces: dict[str, int], prefixes: frozenset[str]):
        self.size = len(words)
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends: list[list[int]] = [[] for _ in range(int(self.lengths.max(initial=0)) + 1)]
        find = pieces.get
        for w, word in enumerate(words):
            length = len(word)
            for start in range(length):
                at = (w << 6 | start) << 20
                ends[start + 1].append(at | find(word[start], 0))  # piece 0 stands for unknown characters
                for end in range(start + 2, length + 1):
                    part = word[start:end]
                    piece = find(part)
                    if piece is not None:
                        ends[end].append(at | piece)
                    if part not in prefixes:
                        break
        self.ends = []
        for found in ends:
            edges = np.sort(np.array(found, np.int64))  # by word
            self.ends.append((edges >> 26, edges >> 20 & 63, edges & 0xFFFFF))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Summed probability of every word's prefixes: (word, position, language)."""
        sums = np.zeros((self.size, len(self.ends), chances.shape[1]))
        sums[:, 0] = 1.0
        for end, (owner, start, piece) in enumerate(self.ends):
            if len(owner):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[first], end] = np.add.reduceat(sums[owner, start] * chances[piece], first)
        return sums

    def expected(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of every piece when word ``w`` occurs ``times[w]`` times."""
        before = self.forward(chances)[..., 0]
        after = np.zeros_like(before)
        rows = np.arange(self.size)
        after[rows, self.lengths] = times / before[rows, self.lengths]
        uses = np.zeros(len(chances))
        for end in range(len(self.ends) - 1, 0, -1):
            owner, start, piece = self.ends[end]
            flow = chances[piece, 0] * after[owner, end]
            uses += np.bincount(piece, flow * before[owner, start], len(chances))
            np.add.at(after, (owner, start), flow)
        return uses


class LanguageModel:
    def __init__(self, pieces: list[str], counts: dict[str, dict[str, int]], rounds: int = 3):
        """``counts`` holds the words of each language with their frequency."""
        self.pieces = {piece: i for i, piece in enumerate(pieces)}
        self.prefixes = frozenset(p[:i] for p in pieces for i in range(1, len(p)))
        self.languages = sorted(counts)
        columns = []
        for language in self.languages:
            words = counts[language]
            lattice = Lattice(list(words), self.pieces, self.prefixes)
            times = np.fromiter(words.values(), float, len(words))
            chances = np.full((len(pieces), 1), 1 / len(pieces))
            for _ in range(rounds):
                uses = lattice.expected(chances, times) + 0.01
                chances = (uses / uses.sum())[:, None]
            columns.append(chances)
        self.chances = np.concatenate(columns, axis=1) if columns else np.empty((len(pieces), 0))

    def reader(self) -> Callable[[list[str]], list[tuple[str, float]]]:
        """A function from texts to their languages and those languages' shares of probability."""
        rows: dict[str, int] = {}
        known = np.empty((0, len(self.languages)))

        def read(texts: list[str]) -> list[tuple[str, float]]:
            nonlocal known
            found = list(map(words_of, texts))
            if len(rows) > REMEMBERED:
                rows.clear()
            new = list(set().union(*found).difference(rows)) if self.languages else []
            if new:
                upto = len(rows) + len(new)
                if upto > len(known):
                    known = np.concatenate([known[:len(rows)], np.empty((2 * upto - len(rows), len(self.languages)))])
                lattice = Lattice(new, self.pieces, self.prefixes)
                known[len(rows):upto] = np.log(lattice.forward(self.chances)[np.arange(len(new)), lattice.lengths])
                rows.update(zip(new, range(len(rows), upto)))
            return [one(words) for words in found]

        def one(words: list[str]) -> tuple[str, float]:
            if not self.languages or not any(any(map(str.isalpha, w)) for w in words):
                return UNKNOWN, 0.0
            scores = known[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0)
            shares = np.exp(scores - scores.max())
            best = int(shares.argmax())
            return self.languages[best], float(shares[best] / shares.sum())

        return read


def learn_languages(docs: DataFrame, vocabulary_file: str | None = None, sample: int = SAMPLE,
                    key: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """A model of the languages of ``docs``, from at most ``sample`` documents of each.

    Documents without a language, and those in the held-out fold of ``key``, take no part.
    """
    usable = docs.filter(F.col(language).isNotNull() & F.col(text).isNotNull() & (crc_fold(key) != 0))
    drawn = F.xxhash64(F.col(key), F.lit(5))
    few = usable.select(F.col(language).alias("_lang"), F.col(key).alias("_key"), drawn.alias("_draw"))
    for by in (["_lang", F.pmod("_draw", F.lit(64))], ["_lang"]):  # first within parts of a language
        few = few.withColumn("_n", F.row_number().over(Window.partitionBy(*by).orderBy("_draw", "_key"))).filter(F.col("_n") <= sample)
    chosen = usable.join(F.broadcast(few.select(F.col("_key").alias(key)).distinct()), key)
    words = map_texts(chosen.select(F.col(language).alias("_lang"), F.col(text).alias("_text")),
                      lambda: lambda value: (words_of(value),), {"words": "array<string>"}, "_lang", "_text")
    counts: dict[str, dict[str, int]] = {}
    for row in words.select("_lang", F.explode("words").alias("word")).groupBy("_lang", "word").count().toLocalIterator():
        counts.setdefault(row["_lang"], {})[row["word"]] = row["count"]
    vocabulary = SentencePieceProcessor(model_file=vocabulary_file or tokenizer_path("piece_bpe_32k.model"))
    pieces = [vocabulary.id_to_piece(i) for i in range(vocabulary.get_piece_size())]
    return LanguageModel(pieces, counts)


def identify_languages(docs: DataFrame, model: LanguageModel | None = None, vocabulary_file: str | None = None,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, held_out, lang_pred, score)`` for every row, repeats included.

    A null text, or one without a letter, gives ``und`` with score 0; so does every text if
    no document has a language to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or learn_languages(docs, vocabulary_file, key=key, text=text))
    read = map_texts(docs, lambda: shared.value.reader(), {"lang_pred": "string", "score": "double"}, key, text,
                     together=64)
    return read.select(key, (crc_fold(key) == 0).alias("held_out"), "lang_pred", "score")
