"""Late views, session zones and emptied days in the page-view feeds; the logit's special cases; the scoring columns."""

import datetime as dt
import random
from dataclasses import replace

import numpy as np
import pytest

from journey.config import ForestConfig
from journey.plans.scoring import SCORING_MART_COLS, ScoringRun
from journey.sources.ingest import PAGE_VIEW_SCHEMA, ingest_page_views
from journey.sources.tables import Sources
from journey.streaming.views import run_daily_views


def views(spark, *rows):
    """Made-up page views of one customer: view time, arrival day and optionally another visitor id."""
    data = [(v[0] if v else "7", t, 5, 10, "trace", "app", d) for t, d, *v in rows]
    return spark.createDataFrame(data, PAGE_VIEW_SCHEMA)


@pytest.fixture
def shanghai(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_late_views_and_future_times_count(spark, scratch, shanghai):
    feed = f"{scratch}/feed"
    first, late = dt.datetime(2023, 7, 1, 23, 30), dt.datetime(2023, 6, 1, 0, 5)
    views(spark, (first, "20230701"), (dt.datetime(2033, 1, 1), "20230701")).coalesce(1).write.parquet(f"{feed}/dt=20230701")
    run_daily_views(spark, feed, f"{scratch}/out", f"{scratch}/state")
    views(spark, (late, "20230702"), (late, "20230702")).coalesce(1).write.parquet(f"{feed}/dt=20230702")
    views(spark, (first, "20230701")).coalesce(1).write.mode("append").parquet(f"{feed}/dt=20230701")
    found = run_daily_views(spark, feed, f"{scratch}/out", f"{scratch}/state").collect()
    assert {(str(r.view_date), r.views) for r in found if r.view_date.year == 2023} == {("2023-06-01", 1), ("2023-07-01", 1)}
    assert {str(r.view_date) for r in found} == {"2023-06-01", "2023-07-01", "2033-01-01"}


def test_rerun_replaces_a_day_that_has_become_empty(spark, scratch, shanghai):
    raw, clean, bad = (f"{scratch}/{x}" for x in ("raw", "clean", "bad"))
    late_evening = dt.datetime(2023, 7, 1, 20, 0)
    views(spark, (late_evening, "20230701"), (late_evening, "20230702")).write.parquet(raw)
    assert {str(r.operate_date) for r in ingest_page_views(spark, raw, clean, bad).collect()} == {"2023-07-01"}
    views(spark, (late_evening, "20230701", "guest"), (late_evening, "20230702")).write.mode("overwrite").parquet(raw)
    assert [r.dt for r in ingest_page_views(spark, raw, clean, bad).collect()] == ["20230702"]
    assert [str(r.dt) for r in spark.read.parquet(bad).collect()] == ["20230701"]


def test_scoring_table_has_its_31_columns_and_window(spark, data_dir):
    run = ScoringRun(Sources(spark, f"{data_dir}/sf0.001"))
    assert tuple(run.mart().columns) == SCORING_MART_COLS and len(SCORING_MART_COLS) == 31
    days = [r.comm_date for r in run.contact_days.select("comm_date").distinct().collect()]
    assert days and min(days) >= run.cfg.window_start and max(days) <= run.cfg.window_end


def test_one_training_serves_all_jobs_and_the_next_day_labels_the_last(spark, data_dir, scratch, monkeypatch):
    from journey.jobs import model
    from journey.plans.model import MODEL_FEATURES, ModelRun

    trainings, train = [], ModelRun.train
    monkeypatch.setattr(ModelRun, "train", lambda self: trainings.append(self) or train(self))
    monkeypatch.setattr(model, "FOREST", ForestConfig(seed=random.getrandbits(30), trees=5, max_depth=5, node_memory_mb=512))
    folder = f"{data_dir}/sf0.001"
    matrix = {tuple(r)[:2]: r[2] for r in model.confusion_matrix(spark, folder).collect()}
    assert sum(matrix.values()) == model.trained(spark, folder)[1].count() and model.auc_score(spark, folder).count() == 1
    first = model.daily_scoring_run(spark, folder, dt.date(2023, 8, 9), scratch).collect()
    second = model.daily_scoring_run(spark, folder, dt.date(2023, 8, 10), scratch).collect()
    assert first and {r.cust_executed_flag for r in first} == {None} and len(trainings) == 1
    past = [r for r in second if r.score_date == dt.date(2023, 8, 9)]
    assert {r.cust_id for r in past} == {r.cust_id for r in first} and all(r.cust_executed_flag in (0, 1) for r in past)
    model.random_forest_train(spark, folder)
    assert len(trainings) == 2
    monkeypatch.setattr(model, "FOREST", replace(model.FOREST, max_depth=3))
    assert model.importances(spark, folder).count() == len(MODEL_FEATURES) and len(trainings) == 3
