"""Benchmark items that consist mostly of numbers.  All texts are made up here."""

import random

from quarry.llm.decontamination import find_leaks


def test_a_table_of_numbers_does_not_hold_a_number_series(spark):
    draw = random.Random(6)
    series = "Continue the series: " + " ".join(str(3 * i) for i in range(1, 30))
    rainfall = "Rainfall by week " + " ".join(str(draw.randint(0, 90)) for _ in range(60))
    names = "Present were " + " ".join(draw.choice(["Ana", "Ben", "Cleo", "Dev"]) for _ in range(40))
    docs = spark.createDataFrame([(1, rainfall), (2, "As asked: " + series), (3, names), (4, rainfall + ". " + names)], "doc_id long, text string")
    items = spark.createDataFrame([(1, series), (2, "Sort these: Zoe Yan Xi Will Vic Uma Tim Sue Rob Quin Pam Oli")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(2, 1)]
