"""Validated ingestion of raw page views into a clean day-partitioned table.

Raw rows are read with a declared schema (no inference over a large folder). Each row gets a reason
when it fails validation; failing rows go to a quarantine table with that reason, clean rows are
de-duplicated and written partitioned by ``dt``. Both writes replace exactly the days of the input: days
with rows by dynamic partition overwrite, days that have none left by an empty partition. Other days stay
untouched. Times carry no zone, so a view's day doesn't depend on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from journey.functions.columns import visitor_id

PAGE_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("vt_mapuid", T.StringType()),
        T.StructField("operate_time", T.TimestampNTZType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("residence_time", T.LongType()),
        T.StructField("visitor_trace", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("cust_id", T.LongType()),
        T.StructField("operate_time", T.TimestampNTZType()),
        T.StructField("operate_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("residence_time", T.LongType()),
        T.StructField("visitor_trace", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)

MAX_RESIDENCE_SECONDS = 86_400


def rejection_reason():
    """Why a raw view is not clean, or null when it is."""
    rt = F.col("residence_time")
    return (
        F.when(visitor_id(F.col("vt_mapuid")).isNull(), "visitor")
        .when(F.col("operate_time").isNull(), "operate_time")
        .when(F.col("product_id").isNull(), "product_id")
        .when(rt.isNull() | (rt < 0) | (rt > MAX_RESIDENCE_SECONDS), "residence_time")
    )


def clean_views(raw: DataFrame) -> DataFrame:
    """Clean rows, exact repeats once, with parsed customer id and view day."""
    return (
        raw.where(rejection_reason().isNull())
        .distinct()
        .select(
            visitor_id(F.col("vt_mapuid")).alias("cust_id"),
            "operate_time",
            F.to_date("operate_time").alias("operate_date"),
            "product_id",
            "residence_time",
            "visitor_trace",
            "platform",
            "dt",
        )
    )


def quarantined_views(raw: DataFrame) -> DataFrame:
    """Every failing row, repeats included, with its reason."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def ingest_page_views(
    spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str, days: list[str] | None = None
) -> DataFrame:
    """Validate raw views (optionally only some days), write clean and quarantined rows by day."""
    raw = spark.read.schema(PAGE_VIEW_SCHEMA).parquet(raw_path)
    if days is not None:
        raw = raw.where(F.col("dt").isin(*days))
    bad = rejection_reason().isNotNull()
    counts = raw.groupBy("dt").agg(F.count_if(~bad).alias("clean"), F.count_if(bad).alias("bad")).collect()
    asked = set(days or ())
    for rows, path, kind in ((clean_views(raw), clean_path, "clean"), (quarantined_views(raw), quarantine_path, "bad")):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(path)
        for day in sorted((asked | {r["dt"] for r in counts}) - {r["dt"] for r in counts if r[kind]}):
            rows.drop("dt").limit(0).write.mode("overwrite").parquet(f"{path}/dt={day}")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
    if days is not None:
        clean = clean.where(F.col("dt").isin(*days))
    return clean.select(
        "cust_id", "operate_time", "operate_date", "product_id", "residence_time", "visitor_trace", "platform", "dt"
    )
