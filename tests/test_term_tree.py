"""The decision tree over terms.  All texts are made up here."""

from quarry.operators import trees


def _rows(spark, texts):
    return trees.with_answers(spark.createDataFrame([(t.split(), y) for t, y in texts], "terms array<string>, label double"))


def test_tree_asks_how_often_a_term_occurs_whatever_the_vocabulary(spark):
    # Only "win" twice, or once with "now", is spam; every text also has a word of its own.
    kinds = [("win", 0.0), ("win win", 1.0), ("win now", 1.0), ("now", 0.0), ("", 0.0)]
    texts = [(f"{text} own{i}", y) for i, (text, y) in enumerate(kinds * 60)]
    tree = trees.grow(_rows(spark, texts), "label", depth=4)
    new = [(f"{text} other{i}", y) for i, (text, y) in enumerate(kinds)]
    assert all((r.score > 0.5) == (r.label == 1.0) for r in tree.score(_rows(spark, new)).collect())
    again = trees.grow(_rows(spark, texts[::-1]).repartition(7), "label", depth=4)
    assert again.scores == tree.scores
    assert [sorted(q.collect()) for q in again.levels] == [sorted(q.collect()) for q in tree.levels]


def test_tree_of_one_class_is_a_leaf(spark):
    tree = trees.grow(_rows(spark, [("a b", 0.0), ("a", 0.0)]), "label")
    assert not tree.levels and tree.scores == {1: 0.0}
