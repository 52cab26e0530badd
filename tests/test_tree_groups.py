"""A forest whose trees don't fit in memory at once is grown, stored and applied in groups."""

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from journey.config import ForestConfig
from journey.plans import model as M
from journey.plans.prep import PrepStats


@pytest.mark.parametrize(("at_once", "groups"), [(10_000, [3]), (160, [2, 1])])
def test_groups_of_trees_make_one_forest(spark, scratch, at_once, groups):
    run = M.ModelRun(None, scratch, ForestConfig(trees=3, max_depth=3, node_memory_mb=64, tree_rows_at_once=at_once), ("a", "b"))
    # Every key twice, with different features: 80 rows to learn from and 20 held out.
    rows = spark.range(100).select(F.expr("id div 2 as order_id"), F.expr("int(id % 3 = 0) as y"), F.expr("double(id % 3) as a"), F.expr("double(id % 7) as b"))
    run.frame = rows.withColumn("in_test", F.col("order_id") >= 40)
    run.stats = PrepStats(0.0)
    found = sorted(tuple(r) for r in run.holdout_predictions().collect())
    assert M.load_meta(spark, scratch)["tree_groups"] == groups
    models = [PipelineModel.load(M.trees_path(scratch, i)) for i in range(len(groups))]
    assert [m.stages[-1].getNumTrees for m in models] == groups
    test = run.frame.where("in_test").orderBy("order_id", "b")
    each = [[r.probability for r in M.predict(m, test, ["order_id", "y"]).collect()] for m in models]
    keys = [(r.order_id, r.y) for r in test.collect()]
    mean = [sum(p * n for p, n in zip(scores, groups)) / 3 for scores in zip(*each)]
    expected = sorted((*k, p) for k, p in zip(keys, mean))
    assert [r[:2] for r in found] == [r[:2] for r in expected] and len(found) == 20
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected])
    assert M.importances(spark, scratch).agg(F.sum("importance")).first()[0] == pytest.approx(1)
