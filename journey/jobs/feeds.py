"""Jobs over the raw feeds: validated ingestion and the current order-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from journey.operators.snapshots import merge_snapshots
from journey.session import run_dir
from journey.sources import ingest
from journey.sources.tables import Sources


def ingest_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Validate raw page views, quarantine bad rows, write clean rows by day; return the clean rows."""
    out = run_dir(spark, "page_views_ingest")
    return ingest.ingest_page_views(
        spark, Sources(spark, folder).path("page_views"), f"{out}/clean", f"{out}/quarantine"
    )


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every order snapshot into a state table keyed by order id; return the current state."""
    return merge_snapshots(spark, Sources(spark, folder).tour_orders, run_dir(spark, "order_state"))
