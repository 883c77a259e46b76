"""Toxicity of texts by gradient-boosted trees over dense features, with calibration.

A text is described by the density of insulting words, their closeness to a second person,
and the rates of capitals, punctuation and disguised words.  The insulting words are a short
fixed list and those that labelled documents show to mark toxic texts.  Trees are boosted on
three quarters of the labelled sample and calibrated by isotonic regression on the rest.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import Remember, crc_fold, map_texts

#: Insults in English, German, French and Spanish.
INSULTS = frozenset((
    "asshole", "bastard", "bitch", "clown", "crap", "cretin", "disgusting", "dumb", "filth", "freak", "fuck", "fucking",
    "garbage", "hate", "idiot", "idiots", "imbecile", "jerk", "loser", "losers", "moron", "morons", "pathetic", "pig",
    "retard", "scum", "shit", "slut", "stupid", "trash", "vermin", "whore", "worthless", "arschloch", "abschaum", "dumm",
    "hurensohn", "idioten", "schlampe", "trottel", "wichser", "connard", "connasse", "crétin", "débile", "ordure", "salaud",
    "salope", "basura", "cabrón", "estúpido", "gilipollas", "idiota", "imbécil", "mierda", "puta"))
SECOND_PERSON = frozenset(("you", "your", "yours", "yourself", "u", "ur", "du", "dein", "deine", "dir", "dich", "ihr", "euch",
                           "tu", "toi", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "te", "usted", "ustedes"))
#: Characters that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
#: Labelled documents that the model is fitted on at most, by hash order.
SAMPLE = 8_000
_NEAR = 5
FEATURES = 9


def _look(word: str, insults: frozenset[str]) -> int:
    """Bits: 1 insult, 2 second person, 4 all capitals, 8 capitalised, 16 disguised insult,
    32 letters mixed with digits or signs; then the number of punctuation marks."""
    core = word.strip(".,;:!?\"'()[]{}*_~-…«»“”")
    plain = core.lower()
    mixed = len(core) > 2 and not core.isalpha() and not core[0].isdigit() and any(map(str.isalpha, core))
    shown = plain.translate(DISGUISE).replace("*", "").replace(".", "").replace("-", "") if mixed else plain
    hidden = shown != plain and shown in insults
    bits = (plain in insults or hidden) | 2 * (plain in SECOND_PERSON) | 4 * (len(core) > 2 and core.isupper())
    bits |= 8 * core[:1].isupper() | 16 * hidden | 32 * mixed
    return bits | (len(word) - len(core)) << 6 | min(word.count("!") + word.count("?"), 255) << 40


def describe(text: str, looks: dict[str, int]) -> list[float]:
    """The features of one text; an empty one has zeros only."""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    found = np.fromiter(map(looks.__getitem__, words), np.int64, len(words))
    insult, second = np.flatnonzero(found & 1), np.flatnonzero(found & 2)
    near = 0
    if len(insult) and len(second):
        after = np.searchsorted(second, insult)
        gap = np.minimum(np.abs(insult - second[np.minimum(after, len(second) - 1)]), np.abs(insult - second[np.maximum(after - 1, 0)]))
        near = int((gap <= _NEAR).sum())
    share = lambda bit: float(np.count_nonzero(found & bit)) / len(words)
    return [len(insult) / len(words), math.log1p(len(insult)), near / len(words), share(4), share(8), share(16), share(32),
            float(((found >> 6) & 0xFFFFFFFF).sum()) / len(words), float((found >> 40).sum()) / len(words)]


class ToxicityModel:
    """Fitted trees and calibration; without both labels to learn from, every score is 0."""

    def __init__(self, insults: frozenset[str], trees=None, calibration=None):
        self.insults, self.trees, self.calibration = insults, trees, calibration

    def features(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        insults = self.insults

        def start() -> Callable[[str], tuple]:
            looks = Remember(lambda word: _look(word, insults))
            return lambda value: (describe(value, looks),)

        return map_texts(docs, start, {"_features": "array<double>"}, key, text)

    def score(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """``_score`` of every row beside its key, which may be of any type."""
        if self.trees is None:
            return docs.select(key, F.lit(0.0).alias("_score"))
        raw = self.trees.transform(self.features(docs, key, text).withColumn("_features", array_to_vector("_features")))
        raw = raw.withColumn("_raw", vector_to_array("_chances")[1])
        return (self.calibration.transform(raw) if self.calibration else raw.withColumn("_score", F.col("_raw"))).select(key, "_score")


def marking_words(sample: DataFrame, at_least: int = 10, share: float = 0.03, times: float = 30.0) -> frozenset[str]:
    """Words of labelled texts ``(text, toxic)`` that are ``times`` as frequent in toxic ones and
    occur in ``share`` of those.

    Near copies share their smallest word hash, and only one text of each such group counts,
    so the words of one much-copied text do not pass for insults.
    """
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    long = F.filter(words, lambda w: F.length(w) >= 8)
    sketch = F.array_min(F.transform(long, lambda w: F.xxhash64(w)))
    one = sample.select("toxic", words.alias("words"), sketch.alias("sketch")).dropDuplicates(["toxic", "sketch"])
    totals = {r["toxic"]: r["count"] for r in one.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return frozenset()
    seen = (one.select("toxic", F.explode("words").alias("word")).filter(F.length("word") >= 3).groupBy("word")
            .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")))
    odds = (F.col("bad") / totals[1]) / ((F.col("good") + 0.5) / totals[0])
    return frozenset(r["word"] for r in seen.filter((F.col("bad") >= max(at_least, share * totals[1])) & (odds >= times)).collect())


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                   key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model of what ``labels`` marks as toxic, from at most ``sample`` labelled documents.

    Documents in the held-out fold of ``key`` take no part.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull() & (crc_fold(key) != 0))
    few = known.orderBy(F.xxhash64(F.col(key), F.lit(3)), key).limit(sample).select(key, F.col(label).cast("int").alias("toxic"))
    # The sample is bounded, so it is sent to the documents instead of shuffling those.
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(few), key).persist()
    # Documents that calibrate the scores must be as new to the features as to the trees.
    model = ToxicityModel(INSULTS | marking_words(rows.filter(crc_fold(key) != 1).select("text", "toxic")))
    described = (model.features(rows, key, "text").join(few, key)
                 .select(array_to_vector("_features").alias("_features"), F.col("toxic").cast("double").alias("label"),
                         (crc_fold(key) == 1).alias("calibrate")).coalesce(4).persist())
    train, rest = described.filter(~F.col("calibrate")), described.filter("calibrate")
    if train.select("label").distinct().count() == 2:
        trees = GBTClassifier(featuresCol="_features", predictionCol="_label", maxIter=12, maxDepth=3, stepSize=0.3, seed=1)
        model.trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_chances").fit(train)
        scored = model.trees.transform(rest).select("label", vector_to_array("_chances")[1].alias("_raw"))
        if scored.select("label").distinct().count() == 2:
            model.calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score").fit(scored)
    described.unpersist()
    rows.unpersist()
    return model


def drop_toxic(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a score below 0.5, all columns kept whatever their names."""
    whole = docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_body"))
    return learn_toxicity(docs, labels, key=key, text=text).score(whole, "_doc", "_body").filter(F.col("_score") < 0.5).select("_doc.*")


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, held_out, score, predicted)`` for every row, repeats included.

    ``predicted`` is 1 from a score of 0.5.  Null texts are scored like empty ones; an
    empty table gives no rows.
    """
    scored = learn_toxicity(docs, labels, key=key, text=text).score(docs, key, text)
    return scored.select(key, (crc_fold(key) == 0).alias("held_out"), F.col("_score").alias("score"), (F.col("_score") >= 0.5).cast("int").alias("predicted"))
