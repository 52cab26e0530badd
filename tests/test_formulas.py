"""Contact metrics, model preparation, statistics and evaluation on hand-worked rows or against numpy."""

import datetime as dt

import numpy as np
import pytest

from journey import config as C
from journey.operators import communication, explore, orders
from journey.plans import model as M
from journey.plans import prep


def test_contact_metrics_by_hand(spark):
    first, third = dt.date(2023, 7, 1), dt.date(2023, 7, 3)
    days = [
        (1, first, C.CHANNEL_PHONE, 60, 2, 1, 1, 0),
        (1, first, C.CHANNEL_WORKCHAT, None, 3, 2, 0, 1),
        (1, third, C.CHANNEL_PHONE, 40, 1, 0, 0, 1),
    ]
    schema = "cust_id int, comm_date date, channel_id int, comm_duration long, comm_num long, active_comm_num long, vac_mention_num long, single_mention_num long"
    spine = spark.createDataFrame([(1,), (2,)], "cust_id int")
    metrics = communication.contact_metrics(spark.createDataFrame(days, schema), ["cust_id"])
    found = {r.cust_id: r.asDict() for r in communication.fill_contact(spine, metrics, ["cust_id"]).collect()}
    assert found[1] == {
        "cust_id": 1, "comm_flag": 1, "first_create_time": first, "comm_days": 2, "comm_freq": 3, "comm_freq_daily_avg": 1.5,
        "call_pct": 0.6667, "robot_pct": 0.0, "officewx_pct": 0.3333, "chat_pct": 0.0, "channels_cnt": 2, "comm_time": 100,
        "comm_time_daily_avg": 50.0, "calls_freq": 3, "calls_freq_daily_avg": 1.5, "active_calls_freq": 1, "active_calls_pct": 0.3333,
        "chats_freq": 3, "chats_freq_daily_avg": 3.0, "active_chats_freq": 2, "active_chats_pct": 0.6667, "vac_mention_num": 1,
        "single_mention_num": 2,
    }
    assert found[2].pop("first_create_time") is None and {v for k, v in found[2].items() if k != "cust_id"} == {0}


def test_preparation_matches_numpy(spark):
    rows = [(None, 10.0, 0, -1, 1, None), (2, None, 3, 4, 0, 5), (4, 40.0, 9, 1, None, 2)]
    frame = spark.createDataFrame(rows, "access_channel_cnt long, lowest_price_avg double, star_level int, cust_type int, sex int, age_group int")
    names = ("access_channel_cnt", "lowest_price_avg")
    found = np.array(prep.standardise(frame, prep.fit_prep(frame, names), names).collect())
    plain = np.array([[0, 10], [2, 25], [4, 40]])
    assert found == pytest.approx((plain - plain.mean(0)) / plain.std(0))
    ones = [{k for k, v in r.asDict().items() if v} for r in prep.one_hot(frame).collect()]
    assert ones == [{"sex_1"}, {"star_level_3", "cust_type_4", "age_group_5"}, {"cust_type_1", "age_group_2"}]


def test_evaluation_by_hand(spark):
    cells = {(0, 0): 50, (0, 1): 10, (1, 0): 5, (1, 1): 15}
    pred = spark.createDataFrame([c for c, n in cells.items() for _ in range(n)], "y int, prediction int")
    conf = M.confusion(pred)
    assert {(r.actual, r.predicted): r.n for r in conf.collect()} == cells
    report = {r.label: tuple(r)[1:] for r in M.classification_report(spark, conf).collect()}
    assert report["1"] == pytest.approx((0.6, 0.75, 2 / 3, 20)) and report["0"] == pytest.approx((50 / 55, 50 / 60, 20 / 23, 60))
    assert report["macro avg"][1] == pytest.approx((0.75 + 5 / 6) / 2) and report["accuracy"][0] == pytest.approx(65 / 80)
    assert M.auc_hard(spark, conf).first().auc_hard == 0.7917


def test_null_profile_and_extreme_levels(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, "b"), (None, "b")], "n int, t string")
    assert {r.column_name: (r.non_null, r.nulls, r.rows) for r in orders.profile_nulls(rows).collect()} == {"n": (3, 1, 4), "t": (3, 1, 4)}
    levels = {r[0]: [str(v) for v in r[1:]] for r in explore.argmax_level(rows, ("n",), ("t",)).collect()}
    assert {"1", "2"} <= set(levels["n"]) and levels["t"].index("b") < levels["t"].index("a")
