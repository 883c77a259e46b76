"""Finding credentials in texts by patterns and by grammars learned from labelled ones.

Patterns name three kinds of credentials.  What they find serves as labelled examples, beside
random strings of the same formats, so that grammars exist however small the corpus is.  Each
kind's strings form a prefix tree over character classes, whose statistically compatible
states are merged into a probabilistic automaton.  Any other credential-like string is scored
by these automata and by those of ordinary tokens.  It counts as a secret if it is as likely
as the labelled strings of a kind and clearly likelier than as an ordinary token.

Ordinary tokens are never credential-like themselves, so a format of unknown credentials is
not taken for an ordinary one however often it occurs.  Names joined from common words are
examples of them too.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.rows import map_texts

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "learned")
_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Other strings that may be credentials: 16 characters or more with a letter and a digit.
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
#: Ordinary tokens, by what they are made of: words alone or numbers alone, of 16 characters
#: or more, and names of 8 to 15 characters in which numbers follow words or separators.
ORDINARY = ("words", "names")
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
_WORD = "(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*|[A-Z]{1,15}(?![A-Za-z]))"
_WORDS = re.compile(f"[/_-]*(?:{_WORD}(?:[/_-]+{_WORD})*|[0-9]+(?:[/_-]+[0-9]+)*)[/_-]*")
_NAME = re.compile(f"[/_-]*(?:{_WORD}[0-9]*|[0-9]+)(?:[/_-]+(?:{_WORD}[0-9]*|[0-9]+))*[/_-]*")
#: Distinct strings of each kind that an automaton is learned from at most; they are those
#: with the smallest hashes, so the choice does not depend on the order of the rows.
SAMPLE = 1000
#: Longest string that an automaton learns from; longer ones are still found and scored.
LONGEST = 512
#: How much likelier than as an ordinary token a secret is, in mean log-probability a symbol.
MARGIN = 0.3
#: Made-up examples of each kind and sort, whatever the corpus holds.
DRAWN = 600
_COMMON = ("a account by chapter count create date document e element event file find first get group i id image index inch info is item "
           "key last list load message model name new next node number of on order page photo read report request section set "
           "size start state summer table test text time to type update user value version view with x y").split()

#: (start, end, kind, start of the secret itself).  An assignment's span begins at its name.
Span = tuple[int, int, str, int]


def pattern_spans(text: str) -> list[Span]:
    """The matches of the patterns; ends are exclusive."""
    found = [(*m.span(), "assign", m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(*m.span(), "access", m.start()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    return found + [(*m.span(), "hex", m.start()) for m in _HEX.finditer(text)]


def candidate_spans(text: str, taken: list[Span]) -> Iterator[tuple[int, int]]:
    """Credential-like strings that do not touch a secret already found."""
    taken, at, reach = sorted((secret, end) for _, end, _, secret in taken), 0, 0
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start and _DIGIT.search(match[0]) and _LETTER.search(match[0]):
            yield start, end


def ordinary_tokens(text: str) -> Iterator[tuple[str, str]]:
    """(sort, token) of the ordinary tokens; :func:`candidate_spans` gives none of them."""
    for token in _TOKEN.findall(text):
        if len(token) >= 16:
            if not (_DIGIT.search(token) and _LETTER.search(token)) and _WORDS.fullmatch(token):
                yield "words", token
        elif _DIGIT.search(token) and _LETTER.search(token) and _NAME.fullmatch(token):
            yield "names", token


def classes(string: str) -> str:
    """The string over an alphabet of character classes: hexadecimal and other lower-case
    letters, upper-case letters, digits; other characters stand for themselves."""
    return string.translate(_CLASSES)


_CLASSES = {ord(c): k for k, cs in (("h", "abcdef"), ("l", "ghijklmnopqrstuvwxyz"), ("U", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                                    ("9", "0123456789")) for c in cs}


def drawn_examples() -> dict[str, list[str]]:
    """Random strings in the formats of the patterns, and ordinary names; always the same ones."""
    draw = random.Random(0)
    upper, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def some(letters: str, least: int, most: int) -> str:
        return "".join(draw.choices(letters, k=draw.randint(least, most)))

    def name(share: float) -> str:
        """Common words in one style of writing; a number follows ``share`` of them."""
        words = draw.choices(_COMMON, k=draw.randint(2, 6))
        joint = draw.choice(("", "", "-", "_", "/"))
        style = draw.choice((str.lower, str.title, str.upper if joint == "_" else str.title))
        words = [style(w) + (some(digits, 1, draw.choice((2, 4, 8))) if draw.random() < share else "") for w in words]
        return joint.join([words[0].lower() if draw.random() < 0.5 else words[0], *words[1:]])

    return {"assign": [some(upper + upper.lower() + digits + "+/_.=-", 16, 40) for _ in range(DRAWN)],
            "access": ["AKIA" + some(upper + digits, 16, 16) for _ in range(DRAWN)],
            "hex": [some("abcdef" + digits, 24, 64) for _ in range(DRAWN)],
            "words": [name(0) for _ in range(DRAWN)], "names": [name(0.4) for _ in range(DRAWN)]}


class FormatAutomaton:
    """Probabilistic automaton merged from the prefix tree of example strings.

    Two states are compatible if the shares of every next symbol, and of strings that end
    there, differ by less than the Hoeffding bound for ``doubt``, here and after each symbol.
    """

    def __init__(self, examples: list[str], doubt: float = 0.05):
        self.doubt = doubt
        self.next: list[dict[str, int]] = [{}]
        self.count: list[defaultdict[str, int]] = [defaultdict(int)]  # "" counts ends
        for string in examples:
            state = 0
            for symbol in string:
                self.count[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.count.append(defaultdict(int))
                state = self.next[state][symbol]
            self.count[state][""] += 1
        self._merge()
        self.total = [sum(c.values()) for c in self.count]

    def _alike(self, a: int, b: int) -> bool:
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            one, two = self.count[a], self.count[b]
            n, m = sum(one.values()), sum(two.values())
            bound = math.sqrt(math.log(2 / self.doubt) / 2) * (n ** -0.5 + m ** -0.5)
            if any(abs(one.get(s, 0) / n - two.get(s, 0) / m) > bound for s in {*one, *two}):
                return False
            todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, state: int) -> None:
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            for symbol, n in self.count[state].items():
                self.count[into][symbol] += n
            for symbol, child in self.next[state].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge(self) -> None:
        """Settle states from the start outwards; each new one joins the first compatible
        settled state or becomes settled itself."""
        settled = [0]
        while fringe := [(s, c, t) for s in settled for c, t in sorted(self.next[s].items()) if t not in settled]:
            parent, symbol, state = fringe[0]
            match = next((s for s in settled if self._alike(s, state)), None)
            if match is None:
                settled.append(state)
            else:
                self.next[parent][symbol] = match
                self._fold(match, state)

    def likelihood(self, string: str) -> float:
        """Mean log-probability of the string's symbols and its end; after a symbol never seen
        in a state, the automaton starts again."""
        state, log = 0, 0.0
        for symbol in [*string, ""]:
            log += math.log((self.count[state].get(symbol, 0) + 0.01) / (self.total[state] + 1))
            state = self.next[state].get(symbol, 0)
        return log / (len(string) + 1)


class Grammars:
    """Automata of all labelled kinds, with what their own examples score at least."""

    def __init__(self, examples: dict[str, list[str]]):
        # Drawn and found examples keep automata of their own, so neither dilutes the other.
        forms = [(kind, sorted(map(classes, strings))) for source in (drawn_examples(), examples) for kind, strings in source.items()]
        self.ordinary = [FormatAutomaton(strings) for sort, strings in forms if sort in ORDINARY and strings]
        self.kinds = []
        for kind, strings in forms:
            if kind in KINDS and strings:
                automaton = FormatAutomaton(strings)
                scores = sorted(map(automaton.likelihood, strings))
                self.kinds.append((automaton, scores[len(scores) // 50]))

    def is_secret(self, string: str) -> bool:
        form = classes(string)
        usual = max(a.likelihood(form) for a in self.ordinary)
        return any((score := a.likelihood(form)) >= least and score > usual + MARGIN for a, least in self.kinds)


def learn_grammars(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Grammars:
    """Automata from the credentials that the patterns find in all of ``docs``.

    At most ``sample`` distinct strings of each kind, and as many ordinary tokens of each
    sort, reach the driver; strings of more than ``LONGEST`` characters are not learned from.
    """

    def start() -> Callable[[str], tuple]:
        def work(value: str) -> tuple:
            spans = pattern_spans(value)
            found = {(kind, value[secret:end]) for _, end, kind, secret in spans}
            found.update(ordinary_tokens(value))
            return ([f"{kind}:{string}" for kind, string in found if len(string) <= LONGEST],)

        return work

    strings = _found_strings(docs, start, text)
    first = Window.partitionBy("kind").orderBy(F.xxhash64("string"), "string")
    # A partial choice in each of many groups keeps a frequent kind out of a single task.
    part = Window.partitionBy("kind", F.pmod(F.xxhash64("string", F.lit(7)), F.lit(64))).orderBy(F.xxhash64("string"), "string")
    few = (strings.distinct().withColumn("n", F.row_number().over(part)).filter(F.col("n") <= sample)
           .withColumn("n", F.row_number().over(first)).filter(F.col("n") <= sample))
    examples = defaultdict(list)
    for kind, string in few.select("kind", "string").collect():
        examples[kind].append(string)
    return Grammars(examples)


def _found_strings(docs: DataFrame, start, text: str) -> DataFrame:
    rows = docs.select(F.lit(0).alias("_none"), F.col(text).alias("_text"))
    found = map_texts(rows, start, {"found": "array<string>"}, "_none", "_text").select(F.explode("found").alias("f"))
    return found.select(F.substring_index("f", ":", 1).alias("kind"), F.expr("substring(f, instr(f, ':') + 1)").alias("string"))


def listed(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans by start, then kind, comma-joined."""
    order = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind, _ in order)


def all_spans(text: str, grammars: Grammars) -> tuple[list[Span], list[Span]]:
    """Spans that the patterns find, and those that only the grammars add."""
    base = pattern_spans(text)
    return base, [(a, b, "learned", a) for a, b in candidate_spans(text, base) if grammars.is_secret(text[a:b])]


def find_secrets(docs: DataFrame, grammars: Grammars | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_assign, n_access, n_hex, base_sha256, spans, n_learned)`` for every row.

    Positions are code points, ends exclusive; an assignment's span is the whole match, from
    the name to the end of the value.
    ``base_sha256`` digests the spans of the patterns alone.  A null text counts as empty; an
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammars or learn_grammars(docs, text))

    def start() -> Callable[[str], tuple]:
        def work(value: str) -> tuple:
            base, more = all_spans(value, shared.value)
            kinds = [kind for _, _, kind, _ in base]
            return (*map(kinds.count, KINDS[:3]), hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + more), len(more))

        return work

    return map_texts(docs, start, {"n_assign": "long", "n_access": "long", "n_hex": "long", "base_sha256": "string",
                                   "spans": "string", "n_learned": "long"}, key, text)


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with each secret, or run of overlapping secrets, replaced by ``mark``; the name
    that a secret is assigned to stays."""
    out, at = [], 0
    for start, end in sorted((secret, end) for _, end, _, secret in spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with all secrets in ``text`` replaced and ``length`` brought up to date."""
    shared = docs.sparkSession.sparkContext.broadcast(learn_grammars(docs, text))
    columns, at, size = docs.columns, docs.columns.index(text), docs.columns.index(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], batch.column(size).to_pylist()
            for row, value in enumerate(batch.column(at)):
                old = value.as_py()
                spans = [s for part in all_spans(old or "", shared.value) for s in part]
                texts.append(redact(old, spans) if spans else old)
                if spans:
                    sizes[row] = len(texts[-1])
            arrays = list(batch.columns)
            arrays[at], arrays[size] = pa.array(texts, pa.string()), pa.array(sizes, batch.column(size).type)
            yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return docs.mapInArrow(run, docs.schema)
