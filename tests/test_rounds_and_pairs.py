"""Work that must stay small per task and per round as tables grow.  All rows are made up here."""

import random

from quarry.operators import graph


def test_rounds_of_core_numbers_broadcast_nothing(spark, monkeypatch):
    plans, store = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: plans.append(df._jdf.queryExecution().toString()) or store(df))
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    cores = graph.core_numbers(edges, spark.createDataFrame([(i,) for i in range(1, 6)], "id long"))
    assert {r.id: r.core for r in cores.collect()} == {1: 2, 2: 2, 3: 2, 4: 1, 5: 0}
    rounds = [p.split("== Physical Plan ==")[1] for p in plans[2:]]
    assert rounds and all("ShuffledHashJoin" in p and "BroadcastExchange" not in p for p in rounds)


def test_rounds_of_pagerank_leave_the_edges_in_place(spark, monkeypatch):
    plans, store = [], graph._checkpoint
    monkeypatch.setattr(graph, "_checkpoint", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or store(df))
    edges = spark.createDataFrame([(1, 2), (1, 2), (2, 2), (2, 3), (3, 1), (3, 4)], "src long, dst long")
    ranks = {r.id: r.rank for r in graph.pagerank(edges, spark.createDataFrame([(i,) for i in range(1, 6)], "id long")).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and abs(ranks[1] - ranks[4]) < 1e-9 and ranks[5] < ranks[1] < ranks[2]
    rounds = plans[2:]
    assert rounds and not any("BroadcastExchange" in p for p in rounds)
    for p in rounds:
        above = p[:p.index("InMemoryTableScan")].splitlines()
        # Between the stored edges and their join nothing is moved.
        assert "ShuffledHashJoin" in [line for line in above if "Exchange" in line or "Join" in line][-1]
