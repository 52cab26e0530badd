"""Scoring-day jobs: the active cohort, its profile, history, behaviour, table and label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journey.operators import cohort
from journey.plans.scoring import ScoringRun
from journey.plans.training import materialise
from journey.session import run_dir
from journey.sources.exports import read_tsv_export, write_tsv_export
from journey.sources.tables import Sources


def _run(spark: SparkSession, folder: str) -> ScoringRun:
    return ScoringRun(Sources(spark, folder))


def active_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Members active the day before the score day."""
    return _run(spark, folder).cohort


def daily_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Active members per day partition and channel."""
    return cohort.daily_active_customers(Sources(spark, folder))


def scoring_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of each active customer, province from the city key."""
    return _run(spark, folder).profile


def pit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per active customer, converted orders and complaints of the 15 days before the score day."""
    return _run(spark, folder).history()


def scoring_browse(spark: SparkSession, folder: str) -> DataFrame:
    """Per active customer, browsing metrics of the scoring window."""
    return _run(spark, folder).browse


def scoring_comm(spark: SparkSession, folder: str) -> DataFrame:
    """Per active customer, contact metrics of the scoring window."""
    return _run(spark, folder).contact


def scoring_behaviour(spark: SparkSession, folder: str) -> DataFrame:
    """Per active customer, browsing and contact metrics plus decision time."""
    return _run(spark, folder).behaviour()


def scoring_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The per-customer scoring table of the score day."""
    return _run(spark, folder).mart()


def next_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Per scored customer, converted vacation orders on the score day."""
    return _run(spark, folder).labels()


def scored_customer_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Profiles and next-day labels of the scored customers, as text exports for analysts, read back and joined.

    ``out`` defaults to a new folder; in a given one a rerun replaces both exports.
    """
    run, out = _run(spark, folder), out or run_dir(spark, "scored_customers")
    labels = materialise(run.labels(), "next_day_labels")
    profiles = run.profile.join(labels.select("cust_id"), "cust_id", "left_semi")
    write_tsv_export(profiles, f"{out}/profiles")
    write_tsv_export(labels, f"{out}/labels")
    return read_tsv_export(spark, f"{out}/profiles", profiles.schema).join(read_tsv_export(spark, f"{out}/labels", labels.schema), "cust_id")
