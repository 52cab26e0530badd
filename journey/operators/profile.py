"""Customer profiles from the attribute tables and the attribute-value (long) profile tables.

The long tables are pivoted with one grouped pass of conditional ``min`` aggregates (one column per
attribute) instead of one join per attribute; the smallest value wins when a customer has several,
so the result does not depend on row order or repeated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import code_lookup, phone_key
from journey.sources.tables import Sources, joined_by_key

ATTR_FLAGS = ("cust_type", "cust_level", "is_inside_staff", "is_distribution", "is_scalper")


def attribute_pivot(profile_features: DataFrame, ids: DataFrame, wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """One row per user in ``ids`` with one column per wanted attribute.

    ``wanted`` maps an output column to (attribute name, source column: feature_name or feature_value).
    """
    names = sorted({a for a, _ in wanted.values()})
    rows = profile_features.where(F.col("three_class_name").isin(*names)).join(
        ids.select(F.col("cust_id").alias("user_id")), "user_id", "left_semi"
    )
    aggs = [
        F.min(F.when(F.col("three_class_name") == attr, F.col(src))).alias(out) for out, (attr, src) in wanted.items()
    ]
    return joined_by_key(rows.groupBy(F.col("user_id").alias("cust_id")).agg(*aggs))


def reachable_channels(access_channels: DataFrame, ids: DataFrame) -> DataFrame:
    """Per user: number and sorted comma list of channels marked reachable (feature_value = 1)."""
    rows = access_channels.where(F.col("feature_value") == 1).join(
        ids.select(F.col("cust_id").alias("user_id")), "user_id", "left_semi"
    )
    channels = rows.groupBy(F.col("user_id").alias("cust_id")).agg(
        F.countDistinct("three_class_name").alias("access_channel_cnt"),
        F.concat_ws(",", F.array_sort(F.collect_set("three_class_name"))).alias("access_channels"),
    )
    return joined_by_key(channels)


TRAINING_ATTRS = {
    "sex": (C.ATTR_SEX, "feature_name"),
    "age": (C.ATTR_AGE, "feature_value"),
    "age_group": (C.ATTR_AGE_BAND, "feature_name"),
    "tel_num": (C.ATTR_PHONE, "feature_value"),
    "user_province": (C.ATTR_PROVINCE, "feature_name"),
    "user_city": (C.ATTR_CITY, "feature_name"),
}

SCORING_ATTRS = {
    "sex": (C.ATTR_SEX, "feature_name"),
    "age_group": (C.ATTR_AGE_BAND, "feature_name"),
    "tel_num": (C.ATTR_PHONE, "feature_value"),
    "user_city": (C.ATTR_CITY, "feature_name"),
    "user_city_key": (C.ATTR_CITY, "feature_value"),
}


def customer_profile(src: Sources, ids: DataFrame) -> DataFrame:
    """One profile row per id: attribute flags, sex, age, band, phone, province, city, channels."""
    ids = ids.select("cust_id")
    attrs = src.cust_attrs.select("cust_id", *ATTR_FLAGS)
    pivot = attribute_pivot(src.profile_features, ids, TRAINING_ATTRS)
    channels = reachable_channels(src.access_channels, ids)
    return (
        ids.join(attrs, "cust_id", "left")
        .join(pivot, "cust_id", "left")
        .join(channels, "cust_id", "left")
        .select("cust_id", *ATTR_FLAGS, *TRAINING_ATTRS, "access_channel_cnt", "access_channels")
    )


def city_province(city_keys: DataFrame) -> DataFrame:
    """City key to province name as stored: smallest non-null province when a key is listed twice."""
    return city_keys.groupBy("city_key").agg(F.min("parent_province_name").alias("user_province"))


def scoring_profile(src: Sources, ids: DataFrame) -> DataFrame:
    """Profile for scoring: the province comes from the city key instead of the province attribute."""
    ids = ids.select("cust_id")
    attrs = src.cust_attrs.select("cust_id", *ATTR_FLAGS)
    pivot = attribute_pivot(src.profile_features, ids, SCORING_ATTRS)
    provinces = city_province(src.city_keys).withColumnRenamed("city_key", "user_city_key")
    channels = reachable_channels(src.access_channels, ids)
    return (
        ids.join(attrs, "cust_id", "left")
        .join(pivot, "cust_id", "left")
        .join(provinces, "user_city_key", "left")
        .join(channels, "cust_id", "left")
        .select(
            "cust_id",
            *ATTR_FLAGS,
            "sex",
            "age_group",
            "tel_num",
            "user_city",
            "user_city_key",
            "user_province",
            "access_channel_cnt",
            "access_channels",
        )
    )


def code_map(profile: DataFrame) -> DataFrame:
    """Sex and age band coded as small integers (exact text match, anything else null)."""
    return profile.select(
        "cust_id",
        code_lookup(F.col("sex"), C.SEX_CODES).cast("int").alias("sex_code"),
        code_lookup(F.col("age_group"), C.AGE_BAND_CODES).cast("int").alias("age_code"),
    )


def profile_phones(profile_features: DataFrame) -> DataFrame:
    """Every (tel_num, cust_id) pair of the phone attribute."""
    return profile_features.where(
        (F.col("three_class_name") == C.ATTR_PHONE) & F.col("feature_value").isNotNull()
    ).select(F.col("feature_value").alias("tel_num"), F.col("user_id").alias("cust_id"))


def phone_to_customer(phone_calls: DataFrame, profile_features: DataFrame) -> DataFrame:
    """Call numbers resolved to customers through profile phones; shared numbers give all owners."""
    numbers = phone_calls.select(phone_key(F.col("cust_tel_no")).alias("tel_num")).where(
        F.col("tel_num").isNotNull()
    ).distinct()
    return profile_phones(profile_features).distinct().join(numbers, "tel_num", "left_semi")
