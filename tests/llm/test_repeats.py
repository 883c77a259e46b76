"""Periodic runs against a search that tries every period.  All texts are made up here."""

import random

from pyspark.sql import functions as F

from quarry.llm.repeats import find_runs, summarize_runs


def every_run(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_texts():
    draw = random.Random(3)
    for letters in ("ab", "abc", "abcdefgh"):
        for _ in range(150):
            words = []
            while len(words) < draw.randint(1, 120):
                words += draw.choices(letters, k=draw.randint(1, 9)) * draw.randint(1, 7)
            yield words
    yield ["x"] * 5
    yield ["x"] * 6
    yield list("abab" * 3) + list("ab" * 500)
    yield [str(i % 700) for i in range(4_000)]


def test_runs_equal_those_of_a_full_search(spark):
    texts = [" \n".join(words) for words in made_up_texts()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("runs", F.lit(1))
    for row in find_runs(docs).collect():
        words = texts[row.doc_id].split()
        wanted = every_run(words)
        assert [tuple(r) for r in row.runs] == wanted
        repeated = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \t\x0b"), (4, "no no no no no no"), (4, "no no no no no no"), (None, "a b"), (5, "été " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarize_runs(find_runs(docs)).collect()))
    none = (0, None, None, None, None)
    assert found == [(0, *none), (1, *none), (2, *none), (3, *none), (4, 1, 0, 6, 1, 6000), (4, 1, 0, 6, 1, 6000), (5, 1, 0, 50_000, 1, 50_000_000)]
    assert find_runs(docs.filter("false")).count() == 0
    assert {r.collapsed for r in find_runs(docs.filter("doc_id = 4")).collect()} == {"no"}


def test_the_strongest_run_is_chosen_by_its_exact_ratio(spark):
    text = "a b c " * 5 + "x " + "d e " * 5 + "y " + "f " * 7
    top = summarize_runs(find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (top.n_runs, top.start, top.length, top.period, top.exponent_milli) == (3, 27, 7, 1, 7000)
