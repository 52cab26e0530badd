"""Running per-customer daily view counts from the page-view feed, as a Structured Streaming job.

The feed folder receives one set of parquet files per day partition; the stream reads it file by
file in arrival order. It keeps no state in memory and has no watermark: a view counts toward its day
however late it arrives, and one wrong time in the future makes no other view late.

Each micro-batch writes its distinct member views under its own partition (view day, batch id) with
dynamic overwrite. The result rows of the view days that the batch touched are then recomputed from all
batches, where exact repeats count once, and overwritten in place. A replayed batch rewrites the same
partitions with the same rows, so a restart from the checkpoint never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from journey.functions.columns import visitor_id
from journey.sources.ingest import PAGE_VIEW_SCHEMA

RAW_COLS = [f.name for f in PAGE_VIEW_SCHEMA.fields]


def member_views(views: DataFrame) -> DataFrame:
    """Views of members with their customer and day, all raw columns kept so that repeats in other batches can be told."""
    named = views.withColumn("cust_id", visitor_id(F.col("vt_mapuid"))).withColumn("view_date", F.to_date("operate_time"))
    return named.where(F.col("cust_id").isNotNull() & F.col("view_date").isNotNull())


def daily_totals(views: DataFrame) -> DataFrame:
    """(cust_id, view_date, views, view_seconds, products), each distinct view counted once."""
    return views.select("cust_id", "view_date", *RAW_COLS).distinct().groupBy("cust_id", "view_date").agg(
        F.count(F.lit(1)).alias("views"),
        F.sum("residence_time").alias("view_seconds"),
        F.countDistinct("product_id").alias("products"),
    )


def _apply_batch(spark: SparkSession, out_dir: str):
    views_path = f"{out_dir}/_views"
    result_path = f"{out_dir}/daily_views"
    kept = StructType([*PAGE_VIEW_SCHEMA.fields, *StructType.fromDDL("cust_id bigint, view_date date, batch_id bigint").fields])

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = member_views(batch)
        days = [r["view_date"] for r in rows.select("view_date").distinct().collect()]
        if days:
            rows.distinct().withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy("view_date", "batch_id").parquet(views_path)
            touched = spark.read.schema(kept).parquet(views_path).where(F.col("view_date").isin(*days))
            daily_totals(touched).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "view_date"
            ).parquet(result_path)

    return apply


def run_daily_views(
    spark: SparkSession,
    feed_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Process every file now in the feed (resuming from the checkpoint) and return the result table."""
    stream = (
        spark.readStream.schema(PAGE_VIEW_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(feed_dir)
    )
    query = (
        stream.writeStream.foreachBatch(_apply_batch(spark, out_dir.rstrip("/")))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_daily_views(spark, out_dir)


RESULT_SCHEMA = "cust_id bigint, views bigint, view_seconds bigint, products bigint, view_date date"


def read_daily_views(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{out_dir.rstrip('/')}/daily_views").select(
        "cust_id", "view_date", "views", "view_seconds", "products"
    )
