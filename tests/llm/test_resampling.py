"""Importance resampling against a plain count of every feature.  All texts are made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.resampling import resample

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def buckets(text):
    words = WORD.findall((text or "").translate(CAPITALS))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(texts, target):
    found = {i: buckets(t) for i, t in texts.items()}
    corpus = Counter(b for _, f in found.values() for b in f)
    aim = Counter(b for t in target for b in buckets(t)[1])
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (corpus.total() + 10_000) / ((corpus[b] + 1) * (aim.total() + 10_000)))) for b in range(10_000)]
    rows = {}
    for i, (_, features) in found.items():
        drawn = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gain[b] for b in features)
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), None]
    order = sorted((-rows[i][2], i) for i, (n, _) in found.items() if n >= 20)
    for rank, (_, i) in enumerate(order[:5 * len(order) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(row) for i, row in rows.items()}


def test_weights_and_draws_equal_a_plain_count(spark):
    draw = random.Random(7)
    words = ["The", "cat's", "ÉTÉ", "été", "中文", "a-b", "x\x85y", "12", " ", "sat", "{on}", "MAT", "🙂"]
    texts = dict(enumerate([None, "", " \t", "!?", "One", "one TWO", "w " * 30_000]
                           + [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(300)]))
    target = ["The cat sat on the mat", None, "", "the MAT sat 12"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.select("*", *(F.lit("x").alias(c) for c in ("score", "features", "weight", "rank", "position", "_pid")))
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resample(docs, aim).collect()}
    assert got == expected(texts, target)
    assert sum(row[3] is not None for row in got.values()) > 5


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(1, "a b c " * 10), (1, "a b c " * 10), (None, "d e f " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(docs, docs.filter("false"), percent=100).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3]
    assert len({r.score for r in found if r.doc_id == 1}) == 1
    assert resample(docs.filter("false"), docs).count() == 0
