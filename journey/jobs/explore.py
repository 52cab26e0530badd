"""Exploration and reporting jobs over the training month and the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import city_name, visitor_id
from journey.operators import explore
from journey.operators.orders import executed, latest_orders, main_direct_sale, route_pair_class
from journey.plans.training import TrainingRun, materialise
from journey.session import run_dir
from journey.sources.citylist import cities_containing, province_of_city, read_city_lookup, write_city_lookup
from journey.sources.tables import Sources

BROWSE_VARS = ("pv", "browsing_time", "browsing_days", "lowest_price_avg")
SCATTER_PAIRS = (("pv", "browsing_time"), ("pv", "browsing_days"), ("browsing_time", "browsing_days"))
OUTBOUND_DAYS = ("20230706", "20230906")


def _run(spark: SparkSession, folder: str) -> TrainingRun:
    return TrainingRun(Sources(spark, folder))


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Converted vacation orders per customer city."""
    run = _run(spark, folder)
    return explore.value_counts(run.base, run.profile, "user_city")


def crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Star level against the three-level conversion flag."""
    return explore.crosstab(_run(spark, folder).base, "star_level")


def level_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion share of each customer type."""
    run = _run(spark, folder)
    return explore.level_shares(run.base, run.profile, "cust_type")


def share_of_total(spark: SparkSession, folder: str) -> DataFrame:
    """Share of all orders in each conversion class."""
    return explore.share_of_total(_run(spark, folder).base, "executed_flag")


def group_means(spark: SparkSession, folder: str) -> DataFrame:
    """Average browsing behaviour per conversion flag."""
    run = _run(spark, folder)
    return explore.group_means(run.browse, run.base)


def argmax_level(spark: SparkSession, folder: str) -> DataFrame:
    """Most and least frequent level of each categorical attribute among converted orders."""
    run = _run(spark, folder)
    rows = (
        run.base.where(F.col("executed_flag") == 1)
        .select("cust_id", "star_level")
        .join(run.profile.select("cust_id", "cust_type", "sex", "age_group", "access_channel_cnt"), "cust_id")
    )
    return explore.argmax_level(rows, ("star_level", "cust_type", "access_channel_cnt"), ("sex", "age_group"))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten-bin histograms of the main browsing metrics."""
    return explore.histogram(_run(spark, folder).browse, BROWSE_VARS)


def binned_scatter(spark: SparkSession, folder: str) -> DataFrame:
    """Two-dimensional binned counts for pairs of browsing metrics."""
    # Ranges and counts both read the metrics, so they are written once.
    return explore.binned_scatter(materialise(_run(spark, folder).browse.select(*BROWSE_VARS), "browse_vars"), SCATTER_PAIRS)


def region_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Converted vacation orders and customers per province, zero where none."""
    run = _run(spark, folder)
    return explore.region_rollup(run.base, run.src.profile_features, run.src.city_keys)


def city_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Converted vacation orders per city within each province."""
    run = _run(spark, folder)
    return explore.city_rollup(run.base, run.src.profile_features, run.src.city_keys)


def province_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical full province names."""
    return explore.province_canonical(Sources(spark, folder).city_keys)


def city_name_province(spark: SparkSession, folder: str) -> DataFrame:
    """Province of each July customer by city name, also where the city key is unknown.

    The lookup is written as a text file and read back; customers per province are written beside it.
    """
    run, path = _run(spark, folder), run_dir(spark, "city_lookup")
    write_city_lookup(explore.province_cities(run.src.profile_features, run.src.city_keys), path)
    lookup = read_city_lookup(spark, path)
    cities = run.profile.where(F.col("user_city").isNotNull()).select("cust_id", city_name(F.col("user_city")).alias("city"))
    found = materialise(province_of_city(cities, lookup, how="left"), "customer_provinces")
    materialise(explore.customers_per_province(found, lookup), "customers_per_province")
    return found


def city_name_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Known cities whose names contain a July customer's city as written, with the number of these customers."""
    run = _run(spark, folder)
    known = materialise(explore.province_cities(run.src.profile_features, run.src.city_keys), "known_cities")
    own = run.profile.where(F.col("user_city").isNotNull()).groupBy(city_name(F.col("user_city")).alias("city"))
    names = materialise(own.agg(F.count(F.lit(1)).alias("customers")), "customer_cities")
    same = F.coalesce(F.col("city") == F.col("known_city"), F.lit(False)).alias("is_exact")
    return names.join(cities_containing(names, known), "city", "left").select("city", "known_city", "province", "customers", same)


def approx_route_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct member visitors and views per viewed route and day."""
    pv = Sources(spark, folder).page_views.select(
        visitor_id(F.col("vt_mapuid")).alias("cust_id"), F.to_date("operate_time").alias("view_date"), "product_id"
    ).where(F.col("cust_id").isNotNull())
    return explore.route_visitors(pv)


def residence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of page residence time per platform."""
    return explore.residence_quantiles(Sources(spark, folder).page_views)


def outbound_model_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per outbound campaign model: calls, conversions within 14 days and signed amounts."""
    src = Sources(spark, folder)
    return explore.outbound_model_effect(src.outbound_effect, src.cust_attrs, *OUTBOUND_DAYS)


def converted_outbound(spark: SparkSession, folder: str) -> DataFrame:
    """Registered customers reached by campaign models 1 and 4 who signed within 14 days."""
    src = Sources(spark, folder)
    return explore.converted_outbound(src.outbound_effect, src.cust_attrs, *OUTBOUND_DAYS)


def repeat_conversion_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The repurchase cycle: days from each customer's converted vacation order to the next one.

    Every order counts in its latest state. A customer's first conversion has no row.
    """
    src = Sources(spark, folder)
    converted = (
        latest_orders(src.tour_orders)
        .where(main_direct_sale() & executed() & F.col("sign_date").isNotNull())
        .join(src.cust_attrs.select("cust_id"), "cust_id", "left_semi")
        .join(route_pair_class(src.route_products), ["route_id", "book_city"])
        .where(F.col("producttype_class_name") == C.VACATION)
    )
    in_order = Window.partitionBy("cust_id").orderBy("sign_date", "order_id")
    return (
        converted.select(
            "cust_id",
            "order_id",
            F.col("sign_date").alias("executed_date"),
            F.lag("order_id").over(in_order).alias("previous_order_id"),
            F.lag("sign_date").over(in_order).alias("previous_date"),
        )
        .where(F.col("previous_order_id").isNotNull())
        .withColumn("gap_days", F.datediff("executed_date", "previous_date"))
    )
