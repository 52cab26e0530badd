"""Many logits in one pass against single fits, and the forest on selected features."""

import numpy as np
import pytest

from journey.config import ForestConfig
from journey.jobs import model


def frame(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(800, 6))
    x[:, 3] = x[:, 0] - x[:, 1]
    y = rng.random(800) < 1 / (1 + np.exp(1 - x[:, 0] - 0.4 * x[:, 2]))
    names = tuple(f"x{i}" for i in range(6))
    rows = [(float(a), *map(float, b)) for a, b in zip(y, x, strict=True)]
    return spark.createDataFrame(rows, " double, ".join(["y", *names]) + " double").repartition(3), names


def test_forest_on_selected_features(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model, "FOREST", ForestConfig(trees=5, max_depth=5, node_memory_mb=512))
    rows = model.selected_feature_forest(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == len({r.feature for r in rows}) == 51 and any(r.selected for r in rows)
    steps = sorted(r.vif_step for r in rows if r.vif_step)
    assert steps == list(range(1, len(steps) + 1))
    for r in rows:
        assert r.selected == (r.vif is not None) and (r.importance is not None) == (r.selected and r.vif_step is None)
        assert r.vif is None or (r.vif > 10) == (r.vif_step is not None)
    assert sum(r.importance or 0 for r in rows) == pytest.approx(1) or not any(r.importance for r in rows)
