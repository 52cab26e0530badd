"""Behaviour of many run dates in one pass against single days, one by one, and after repeated deliveries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from journey.config import ForestConfig, ScoringConfig
from journey.jobs import model, scoring

LAST, ORDERS = dt.date(2023, 8, 10), ("20230731", dt.date(2023, 6, 1))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("part", ["sf0.001", "odd"])
def test_last_run_date_equals_the_scoring_window(spark, data_dir, part):
    folder = f"{data_dir}/{part}"
    found = model.rolling_behaviour(spark, folder, LAST - dt.timedelta(days=2), LAST)
    assert found.select("run_date", "cust_id").distinct().count() == found.count()
    want = scoring.scoring_browse(spark, folder)
    assert rows(found.where(F.col("run_date") == F.lit(LAST)).select(want.columns)) == rows(want)


def test_customer_day_model_reports_every_test_day(spark, data_dir, monkeypatch):
    monkeypatch.setattr(model, "FOREST", ForestConfig(seed=random.getrandbits(30), trees=5, max_depth=5, node_memory_mb=512))
    folder = f"{data_dir}/sf0.001"
    found = {r.run_date: r for r in model.customer_day_model(spark, folder).collect()}
    tested = model.scoring_backtest(spark, folder).groupBy("run_date").agg(F.count("*"), F.sum("cust_executed_flag")).collect()
    assert {(d, r.customers, r.buyers) for d, r in found.items()} == {tuple(r) for r in tested}
    for r in found.values():
        mixed = 0 < r.buyers < r.customers
        assert all((0 <= a <= 1) if mixed else a is None for a in (r.auc_customer_days, r.auc_orders))
