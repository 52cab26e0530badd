"""Training-month jobs: each takes a session and the folder of warehouse tables.

They return lazy DataFrames; the caller decides whether to collect, count or write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journey.operators import browsing, communication, orders, profile
from journey.plans.training import TrainingRun
from journey.session import run_dir
from journey.sources.tables import Sources


def _run(spark: SparkSession, folder: str) -> TrainingRun:
    return TrainingRun(Sources(spark, folder))


def order_base(spark: SparkSession, folder: str) -> DataFrame:
    """July orders of registered customers with conversion date, flag and product class."""
    return orders.order_base(Sources(spark, folder))


def cohort_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with a qualifying July order."""
    return orders.cohort_ids(orders.order_base(Sources(spark, folder)))


def route_dim_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension reduced to one class and one price per route and booking city."""
    return orders.route_dim_dedupe(Sources(spark, folder).route_products)


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per cohort customer."""
    return _run(spark, folder).profile


def code_map(spark: SparkSession, folder: str) -> DataFrame:
    """Sex and age band of every cohort customer coded as small integers."""
    return profile.code_map(_run(spark, folder).profile)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, converted and complained orders of the customer in the 15 days before."""
    return _run(spark, folder).history


def distinct_views(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated member page views over both platforms and all days."""
    return browsing.distinct_views(Sources(spark, folder).page_views)


def coupon_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which each customer claimed a coupon, with the number of claims."""
    return browsing.coupon_days(Sources(spark, folder).coupon_claims)


def browse_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Every view of each ordering customer paired with each of their orders, flagged in-window."""
    return _run(spark, folder).browse_detail()


def browse_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, browsing metrics of the 15 days before the order date."""
    return _run(spark, folder).browse


def lookback_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, browsing metrics for 7-, 15- and 30-day look-backs, to choose the window length."""
    run = _run(spark, folder)
    return browsing.lookback_sensitivity(run.base, run.cohort, run.src, run.cfg)


def call_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort customer and day, connected call-centre calls."""
    return _run(spark, folder).daily_calls()


def robot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort customer and day, answered robot calls."""
    return _run(spark, folder).daily_robot()


def workchat_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort customer and day, work-messenger messages."""
    return _run(spark, folder).daily_workchat()


def servicechat_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per cohort customer and day, online-service messages."""
    return _run(spark, folder).daily_servicechat()


def keyword_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Every chat message flagged for product-class keywords."""
    return communication.keyword_flags(Sources(spark, folder).chat_messages)


def phone_to_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Call numbers resolved to customers through the profile phone attribute."""
    src = Sources(spark, folder)
    return profile.phone_to_customer(src.phone_calls, src.profile_features)


def communication_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, every daily contact record of its customer, flagged when in the look-back."""
    return _run(spark, folder).communication_detail()


def communication_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, 21 contact metrics over the look-back window."""
    return _run(spark, folder).contact


def decision_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per order, days from the first browse or contact in the window to the order date."""
    return _run(spark, folder).decision_time()


def training_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The 55-column training mart, written as parquet partitioned by order month and read back."""
    mart = _run(spark, folder).mart()
    out = run_dir(spark, "training_mart")
    write_mart(mart, out)
    return spark.read.parquet(out).drop("order_month")


def write_mart(mart: DataFrame, path: str) -> None:
    """Write a mart for analysis, one folder per order month."""
    mart.withColumn("order_month", F.date_format("order_date", "yyyyMM")).write.mode("overwrite").partitionBy(
        "order_month"
    ).parquet(path)


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, customers and orders of each order snapshot."""
    return orders.table_profile(Sources(spark, folder).tour_orders)


def profile_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null and non-null counts of every column of the order snapshots."""
    return orders.profile_nulls(Sources(spark, folder).tour_orders)

