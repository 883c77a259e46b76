"""Finding benchmark items in documents, also with exchanged numbers, names and units.

Texts are read as templates: numbers, names (capitalised words) and units after a number
become typed placeholders.  A capitalised word that begins a sentence may be a name or not,
so its windows are read both ways; a copy begins its sentences where the item does, so documents
need only the readings in which all such words are names, or none.  Windows of five words are hashed in these forms and in
plain lower case, so an item is also found where only capitals differ.  An item counts as
found when a document holds at least 80 % of its windows and what stands in the placeholders
was exchanged consistently: one value of the item always became the same value.  Where a
document offers several fillings of a window, those that lie as in a copy of the item count.
A document whose plain windows alone suffice holds the item whatever else it fills in.

A bitmap of fixed size, built by Spark from the benchmark's windows, travels to the tasks and
drops most windows of the documents early; the others are compared exactly by a hash join.
"""

from __future__ import annotations

from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import Remember
from quarry.session import shared_root

WINDOW = 5
#: Bits of the bitmap (2 MB, a power of two), whatever the size of the benchmark.
BITS = 1 << 24
UNITS = ("cm", "days", "degrees", "dollars", "euros", "feet", "ft", "g", "hours", "inches", "kg", "km", "l", "lb", "m",
         "meters", "metres", "miles", "minutes", "ml", "mm", "months", "mph", "percent", "pounds", "seconds", "weeks", "years")
_NUMBER, _NAME, _UNIT = (xxhash.xxh64_intdigest(f"<{kind}>") for kind in ("number", "name", "unit"))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _word(word: str) -> bytes:
    """Hash, hash as a part of a template and flags of a blank-delimited word, 8 bytes each.

    Flags: 1 capitalised, 2 ends a sentence, 4 number, 8 unit, 16 no letter or digit.
    """
    core = word
    while core and not core[0].isalnum():
        core = core[1:]
    while core and not core[-1].isalnum():
        core = core[:-1]
    ends = 2 * word.rstrip("\"')]»”’").endswith((".", "!", "?"))
    if not core:
        return pack("QQQ", 0, 0, 16 | ends)
    plain = core.lower()
    own = xxhash.xxh64_intdigest(plain)
    if core[0].isdigit() and not any(map(str.isalpha, core)):
        return pack("QQQ", own, _NUMBER, 4 | ends)
    return pack("QQQ", own, own, core[0].isupper() | ends | 8 * (plain in UNITS))


class Templates:
    """Hashes of all windows of a text, with what stands in their placeholders."""

    def __init__(self, size: int = WINDOW):
        self.size, self.words = size, Remember(_word)

    def windows(self, text: str, every_reading: bool = True) -> tuple[list[str], np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray | None]]]:
        """The words, which of them hold letters or digits, and (places, window hashes, placeholder marks by window) of each form.

        The plain form comes first and has no marks; the others hold only windows with both
        placeholders and ordinary words, since numbers alone say nothing.  Sentence openings are read as
        names or words in every combination, or else all in the same way.
        """
        words = text.split()
        table = np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.uint64).reshape(-1, 3)
        real = np.flatnonzero((table[:, 2] & 16) == 0)
        after_end = np.concatenate([[True], (table[:-1, 2] & 2) > 0])[real]
        plain, typed, flags = np.ascontiguousarray(table[real].T)
        number, capital = (flags & 4) > 0, (flags & 1) > 0
        name, opening = capital & ~after_end, capital & after_end
        unit = ((flags & 8) > 0) & np.concatenate([[False], number[:-1]])[:len(real)]
        typed = np.where(name, np.uint64(_NAME), np.where(unit, np.uint64(_UNIT), typed))
        slot, size = name | number | unit, min(self.size, len(real))
        rolled = self._roll(plain)
        forms = [(np.arange(len(rolled)), rolled, None)]
        if not (slot | opening).any():
            return words, real, forms
        marks, held = sliding_window_view(slot, size), self._count(slot)
        at = np.flatnonzero((held > 0) & (held < size))
        forms.append((at, self._roll(typed)[at], marks[at]))
        opening &= ~slot
        at = np.flatnonzero((self._count(opening) > 0) & (self._count(slot | opening) < size))
        if not every_reading:
            if len(at):
                named = self._roll(np.where(opening, np.uint64(_NAME), typed))[at]
                forms.append((at, named, sliding_window_view(slot | opening, size)[at]))
            return words, real, forms
        openings = sliding_window_view(opening, size)[at]
        hashes, marks = sliding_window_view(typed, size)[at], marks[at]
        rank = np.where(openings, openings.cumsum(axis=1) - 1, size)
        count = openings.sum(axis=1)
        for chosen in range(1, 1 << int(count.max(initial=0))):  # which of a window's openings are names
            some = np.flatnonzero(count >= chosen.bit_length())
            named = (chosen >> rank[some]) & 1 > 0
            forms.append((at[some], self._roll(np.where(named, np.uint64(_NAME), hashes[some]).T), marks[some] | named))
        return words, real, forms

    def _count(self, marks: np.ndarray) -> np.ndarray:
        """How many of each window's words are marked."""
        sums = np.concatenate([[0], np.cumsum(marks)])
        size = min(self.size, len(marks))
        return sums[size:] - sums[:len(sums) - size]

    def _roll(self, hashes: np.ndarray) -> np.ndarray:
        """One hash per window, from the hashes of a text's words or of the windows' columns."""
        size = min(self.size, len(hashes))
        if not size:
            return np.empty(0, np.uint64)
        columns = hashes if hashes.ndim == 2 else [hashes[i:len(hashes) - size + 1 + i] for i in range(size)]
        rolled = np.full(len(columns[0]), size, np.uint64)
        for column in columns:
            rolled = (rolled ^ column) * _STEP
            rolled ^= rolled >> np.uint64(29)
        return rolled


def template_windows(texts: DataFrame, key: str, text: str, size: int = WINDOW, bitmap: bytes | None = None,
                     repeats: bool = False) -> DataFrame:
    """``(key, place, hash, slots, first)``: the windows of each text in every form.

    Plain windows are listed once, and templates at the places of these; with ``repeats``,
    templates are listed at all their places.  ``first`` marks one window of each hash.
    ``place`` is the window's first position and ``slots`` what its placeholders hold, in
    lower case (none in the plain form).  With a ``bitmap`` only windows it marks are kept, and
    sentence openings are read as all words or all names.
    """
    rows = texts.select(F.col(key), F.col(text).cast("string"))
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(size)
        marks = shared.value and np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            owner, places, hashes, slots, firsts = [], [], [], [], []
            for row, value in enumerate(batch.column(1)):
                words, real, forms = templates.windows(value.as_py() or "", every_reading=marks is None)
                for at, rolled, filled in forms:
                    kept = np.arange(len(rolled))
                    if marks is not None:
                        bit = rolled & np.uint64(BITS - 1)
                        kept = np.flatnonzero((marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
                        if not len(kept):
                            listed = kept if filled is None else listed
                            continue
                    first = np.zeros(len(rolled), bool)
                    first[kept[np.unique(rolled[kept], return_index=True)[1]]] = True
                    if filled is None:
                        kept = listed = np.flatnonzero(first)
                    elif not repeats:
                        kept = kept[np.isin(at[kept], listed)]
                    firsts.append(first[kept])
                    owner += [row] * len(kept)
                    places += at[kept].tolist()
                    hashes.append(rolled[kept].view(np.int64))
                    slots += [[]] * len(kept) if filled is None else [
                        [words[real[i + j]].strip(".,;:!?\"'()").lower() for j in np.flatnonzero(held).tolist()]
                        for i, held in zip(at[kept].tolist(), filled[kept])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), pa.array(places, pa.int32()),
                 pa.array(np.concatenate([*hashes, np.empty(0, np.int64)])), pa.array(slots, pa.list_(pa.string())),
                 pa.array(np.concatenate([*firsts, np.empty(0, bool)]))],
                names=[key, "place", "hash", "slots", "first"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{key}` {kind}, place int, hash long, slots array<string>, first boolean")


def window_bitmap(windows: DataFrame) -> bytes:
    """One bit per window hash modulo ``BITS``, gathered by Spark in blocks of 4 KB."""
    bit = F.pmod(F.conv(F.hex("hash"), 16, 10).cast("decimal(20,0)"), F.lit(BITS)).cast("long") + 1
    blocks = (windows.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    whole = bytearray(BITS // 8)
    for block in blocks.collect():
        start = (block["block"] - 1) * 4096
        whole[start:start + len(block["bits"])] = block["bits"]
    return bytes(whole)


def steadiest_exchange(place: np.ndarray, at: np.ndarray, source: pa.ListArray, target: pa.ListArray) -> float:
    """Share of an item's placeholders whose value became what it mostly became.

    Row by row, the item's window at ``place`` with values ``source`` equals the document's
    window ``at`` with values ``target``.  A copy shifts all places alike, so for every shift
    each place takes its nearest match; the best shift counts.  Equal fillings count once.
    """
    sizes, shift = source.value_lengths().to_numpy(), at - place
    ids = pa.concat_arrays([source.flatten(), target.flatten()]).dictionary_encode()
    old, new = ids.indices.to_numpy().astype(np.int64).reshape(2, -1)
    swaps = np.full((len(place), sizes.max()), -1, np.int64)
    swaps[np.arange(swaps.shape[1]) < sizes[:, None]] = old * len(ids.dictionary) + new
    order = np.lexsort((-sizes, shift, place))  # of equal matches, the one with most placeholders
    place, shift, swaps = place[order], shift[order], swaps[order]
    once = (np.diff(place, prepend=-1) != 0) | (np.diff(shift, prepend=shift[0]) != 0)
    place, shift, swaps = place[once], shift[once], swaps[once]
    start = np.flatnonzero(np.diff(place, prepend=-1))
    last, low = np.append(start[1:], len(place)) - 1, shift.min()
    span = shift.max() - low + 1
    line = np.repeat(np.arange(len(start)), last - start + 1) * span + shift - low
    shifts, often = np.unique(shift, return_counts=True)
    best = 0.0
    for one in shifts[np.argsort(-often, kind="stable")]:
        right = np.searchsorted(line, np.arange(len(start)) * span + one - low)
        left, right = np.maximum(right - 1, start), np.minimum(right, last)
        taken = np.unique(swaps[np.where(abs(shift[left] - one) < abs(shift[right] - one), left, right)], axis=0)
        kinds, count = np.unique(taken[taken >= 0], return_counts=True)
        values = np.flatnonzero(np.diff(kinds // len(ids.dictionary), prepend=-1))
        best = max(best, np.maximum.reduceat(count, values).sum() / count.sum())
        if best == 1:
            break
    return float(best)


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8, consistency: float = 0.8, size: int = WINDOW,
               key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """``(key, item, n_found, n_windows, containment, slot_consistency)`` of every document
    and benchmark item that it holds.

    A text of fewer than ``size`` words is one window and is found only in a document that
    consists of it.  Null and wordless texts have no windows.  Repeated rows give one pair.
    """
    shared_root(docs.sparkSession)
    items = (benchmark.select(F.col(item).alias("_item"), F.col(text).alias("_text")))
    asked = template_windows(items, "_item", "_text", size).checkpoint()
    total = asked.groupBy("_item").agg(F.count_distinct("place").alias("n_windows"))
    offered = template_windows(docs.select(F.col(key).alias("_doc"), F.col(text).alias("_text")), "_doc", "_text", size,
                               window_bitmap(asked), repeats=True).withColumnRenamed("place", "_at").checkpoint()
    asked = asked.select("_item", "place", F.col("hash").alias("_hash"), F.col("slots").alias("_from"))
    same = (F.col("hash") == F.col("_hash")) & (F.size("slots") == F.size("_from"))
    found = (offered.filter("first").join(asked, same)
             .groupBy("_doc", "_item", "place").agg(F.max(F.size("_from") == 0).alias("_plain"))
             .groupBy("_doc", "_item").agg(F.count("place").alias("n_found"), F.count_if("_plain").alias("_n_plain"))
             .join(total, "_item").withColumn("containment", F.col("n_found") / F.col("n_windows"))
             .filter(F.col("containment") >= containment).checkpoint())
    pairs = found.filter(F.col("_n_plain") / F.col("n_windows") < containment).select(F.col("_doc").alias("_of"), "_item")
    fillings = (pairs.join(asked.filter(F.size("_from") > 0), "_item")
                .join(offered, same & F.col("_of").eqNullSafe(F.col("_doc")))
                .select("_of", F.col("_item").alias("_what"), "place", "_at", "_from", "slots"))

    def compare(keys: tuple, group: pa.Table) -> pa.Table:
        place, at = (group[c].to_numpy().astype(np.int64) for c in ("place", "_at"))
        source, target = (group[c].combine_chunks() for c in ("_from", "slots"))
        return group.select(["_of", "_what"]).slice(0, 1).append_column(
            "slot_consistency", pa.array([steadiest_exchange(place, at, source, target)]))

    kinds = ", ".join(f"{c} {fillings.schema[c].dataType.simpleString()}" for c in ("_of", "_what"))
    steady = fillings.groupBy("_of", "_what").applyInArrow(compare, f"{kinds}, slot_consistency double")
    return (found.join(steady, F.col("_doc").eqNullSafe(F.col("_of")) & (F.col("_item") == F.col("_what")), "left")
            .withColumn("slot_consistency", F.coalesce("slot_consistency", F.lit(1.0)))
            .filter(F.col("slot_consistency") >= consistency)
            .select(F.col("_doc").alias(key), F.col("_item").alias(item), "n_found", "n_windows", "containment",
                    "slot_consistency"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``."""
    return docs.join(find_leaks(docs, benchmark, key=key, text=text).select(key).distinct(), key, "left_anti").select(docs.columns)
