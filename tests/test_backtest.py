"""Daily scores over several days against single days and their labels; drift and daily AUC against brute force."""

import datetime as dt
import random

import pytest

from journey.jobs import model, scoring
from journey.operators.cohort import pit_history
from journey.config import ForestConfig, ScoringConfig
from journey.plans import model as M


def test_backtest_days_stand_alone_and_carry_the_next_day_labels(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(model, "FOREST", ForestConfig(trees=5, max_depth=5, node_memory_mb=512))
    folder, last = f"{data_dir}/sf0.001", dt.date(2023, 8, 10)
    both = model.scoring_backtest(spark, folder, last - dt.timedelta(days=1), last, f"{scratch}/scores").collect()
    alone = model.scoring_backtest(spark, folder, last, last, f"{scratch}/scores").collect()
    assert len({(r.run_date, r.cust_id) for r in both}) == len(both)
    assert sorted(r for r in both if r.run_date == last) == sorted(alone)
    assert {r.run_date for r in spark.read.parquet(f"{scratch}/scores").select("score_date").toDF("run_date").collect()} == {r.run_date for r in both}
    labels = {r.cust_id: (r.cust_executed_flag, r.executed_count) for r in scoring.next_day_label(spark, folder).collect()}
    assert {r.cust_id: (r.cust_executed_flag, r.executed_count) for r in alone} == labels


def test_history_as_known_then_leaves_later_events_out(spark):
    day, ids = dt.date(2023, 8, 5), spark.createDataFrame([(1,)], "cust_id long")
    schema = """order_id long, cust_id long, create_time timestamp_ntz, sign_date date, cancel_flag int, sign_flag int, cancel_sign_flag int,
        valid_flag int, is_sub int, distribution_flag int, complaint_flag int, complaint_time timestamp_ntz, dt string"""
    made, late = dt.datetime(2023, 8, 1), dt.datetime(2023, 8, 5)
    rows = [(k, 1, made, signed, 0, 1, 0, 1, 0, 0, 1, complained, "20230810") for k, (signed, complained) in enumerate([(day, made), (day - dt.timedelta(days=1), late), (None, None)])]

    class Source:
        tour_orders = spark.createDataFrame(rows, schema)

    counts = lambda known: tuple(pit_history(Source, ids, ScoringConfig(day, snapshot="20230810", as_known_then=known)).first())
    assert counts(False) == (1, 3, 3) and counts(True) == (1, 2, 2)


def test_daily_auc_counts_ties_half(spark):
    rng = random.Random(5)
    rows = [(d, rng.randrange(2) if d < 3 else 0, rng.randrange(6) / 5) for d in range(4) for _ in range(60)]
    pred = spark.createDataFrame([(*r, int(r[2] >= 0.5)) for r in rows], "day int, y int, probability double, prediction int")
    for r in M.daily_evaluation(pred, "day").collect():
        pos, neg = ([p for d, y, p in rows if (d, y) == (r.day, label)] for label in (1, 0))
        want = sum((a > b) + (a == b) / 2 for a in pos for b in neg) / (len(pos) * len(neg)) if pos and neg else None
        assert r.auc == pytest.approx(want) if pos else r.auc is None
        assert (r.tp, r.fn, r.fp, r.tn) == (sum(p >= 0.5 for p in pos), sum(p < 0.5 for p in pos), sum(p >= 0.5 for p in neg), sum(p < 0.5 for p in neg))
