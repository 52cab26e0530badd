"""Customer jobs: visits, recommendations, campaign uplift, signing delays, segments and removal of personal records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from journey.operators import outcomes, purge, segments, visits
from journey.plans.training import materialise
from journey.session import run_dir
from journey.sources.tables import Sources

#: Days whose outbound calls are judged: each has the full look-back before it and two weeks of orders after it.
UPLIFT_DAYS = (dt.date(2023, 7, 6), dt.date(2023, 7, 27))
LAST_SNAPSHOT = dt.date(2023, 8, 10)


def visit_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer visit with the orders and purchases that it led to."""
    src = Sources(spark, folder)
    return visits.visit_conversion(materialise(visits.viewed_slots(src.page_views), "viewed_slots"), src.tour_orders)


def also_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """Per travel product, the ten products most often viewed by the same customers."""
    src = Sources(spark, folder)
    return visits.also_viewed(src.page_views, src.route_products)


def outbound_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Per outbound campaign model, purchases beyond those of equally active customers without a call."""
    src = Sources(spark, folder)
    days = outcomes.customer_days(src, LAST_SNAPSHOT.strftime("%Y%m%d"), *UPLIFT_DAYS)
    return outcomes.outbound_uplift(materialise(days, "customer_days"), src.cust_attrs.count())


def signing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Per product class, the share of orders signed within so many days."""
    return outcomes.signing_delay(Sources(spark, folder), LAST_SNAPSHOT)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Six groups of customers who browse and buy alike."""
    return segments.customer_segments(materialise(segments.customer_counts(Sources(spark, folder)), "customer_counts"))


def purge_deregistered(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all tables without deregistered customers and reports how many rows went from each."""
    src = Sources(spark, folder)
    return purge.purge_deregistered(src, materialise(purge.deregistered(src), "deregistered"), run_dir(spark, "purged"))
