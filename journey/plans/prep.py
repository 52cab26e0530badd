"""Model frame preparation: imputation, population standardisation and drop-first dummies.

Preparation statistics (the price mean, each feature's mean and population deviation, the dummy
levels) are fitted once in one aggregate pass and kept in ``PrepStats``; the same stored values are
applied to training and to scoring rows, so a scoring day is never refitted on its own data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.functions.columns import code_lookup

# The fifteen numeric model features, in model order.
FEATURES = (
    "access_channel_cnt", "lowest_price_avg", "executed_orders_count", "complaint_orders_count", "decision_time",
    "browsing_days", "pv", "pv_daily_avg", "browsing_time", "browsing_time_daily_avg", "browsing_products_cnt",
    "browsing_products_cnt_daily_avg", "browsing_vac_prd_cnt", "browsing_single_prd_cnt", "collect_coupons_cnt",
)

# Contact metrics that complete the 35 numeric columns of the full encoded frame.
CONTACT_FEATURES = (
    "comm_days", "comm_freq", "comm_freq_daily_avg", "call_pct", "robot_pct", "officewx_pct", "chat_pct",
    "channels_cnt", "comm_time", "comm_time_daily_avg", "calls_freq", "calls_freq_daily_avg", "active_calls_freq",
    "active_calls_pct", "chats_freq", "chats_freq_daily_avg", "active_chats_freq", "active_chats_pct",
    "vac_mention_num", "single_mention_num",
)
# The 35 numeric columns of the full encoded frame, in training-table order.
NUMERIC_35 = (
    "access_channel_cnt", "executed_orders_count", "complaint_orders_count", "decision_time", "browsing_days", "pv",
    "pv_daily_avg", "browsing_time", "browsing_time_daily_avg", "browsing_products_cnt",
    "browsing_products_cnt_daily_avg", "lowest_price_avg", "browsing_vac_prd_cnt", "browsing_single_prd_cnt",
    "collect_coupons_cnt",
) + CONTACT_FEATURES

# Dummy levels: every level but the first gets a 0/1 column.
LEVELS = {
    "star_level": (0, 1, 2, 3, 4, 5, 6, 7),
    "cust_type": (-1, 1, 2, 3, 4),
    "sex": (0, 1),
    "age_group": (1, 2, 3, 4, 5),
}


def dummy_names(levels: dict = LEVELS) -> list[str]:
    return [f"{v}_{lvl}" for v, lv in levels.items() for lvl in lv[1:]]


@dataclass
class PrepStats:
    price_mean: float | None
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    levels: dict = field(default_factory=lambda: {k: list(v) for k, v in LEVELS.items()})

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(s: str) -> "PrepStats":
        return PrepStats(**json.loads(s))


def impute(frame: DataFrame, price_mean: float | None) -> DataFrame:
    """Reachable-channel count null -> 0; average browsed price null -> the fitted mean."""
    price = F.col("lowest_price_avg")
    if price_mean is not None:
        price = F.coalesce(price, F.lit(float(price_mean)))
    return frame.withColumn("access_channel_cnt", F.coalesce(F.col("access_channel_cnt"), F.lit(0)).cast("bigint")).withColumn(
        "lowest_price_avg", price.cast("double")
    )


def fit_prep(frame: DataFrame, features: tuple[str, ...] = FEATURES) -> PrepStats:
    """Fit imputation and scaling statistics in two aggregate passes (price mean, then moments)."""
    price_mean = frame.agg(F.avg("lowest_price_avg")).first()[0]
    imputed = impute(frame, price_mean)
    aggs = []
    for c in features:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    row = imputed.agg(*aggs).first()
    means = {c: row[f"m_{c}"] for c in features}
    stds = {c: row[f"s_{c}"] for c in features}
    return PrepStats(price_mean=price_mean, means=means, stds=stds)


def scaled(stats: PrepStats, c: str) -> Column:
    """(x - mean) / population deviation, or x - mean for a constant column, with the stored statistics."""
    mean, deviation = stats.means.get(c), stats.stds.get(c)
    if mean is None:
        return F.lit(None).cast("double").alias(c)
    return ((F.col(c).cast("double") - F.lit(mean)) / F.lit(deviation or 1.0)).alias(c)


def standardise(frame: DataFrame, stats: PrepStats, features: tuple[str, ...] = FEATURES, keep: tuple[str, ...] = ()) -> DataFrame:
    return impute(frame, stats.price_mean).select(*keep, *[scaled(stats, c) for c in features])


def dummies(levels: dict = LEVELS) -> dict[str, Column]:
    """A 0/1 column for every level but the first; null or unlisted values give zeros."""
    return {f"{v}_{lvl}": F.when(F.col(v) == F.lit(lvl), 1).otherwise(0).alias(f"{v}_{lvl}") for v, lv in levels.items() for lvl in lv[1:]}


def one_hot(frame: DataFrame, levels: dict = LEVELS, keep: tuple[str, ...] = ()) -> DataFrame:
    return frame.select(*keep, *dummies(levels).values())


def encoded(frame: DataFrame, stats: PrepStats, features: tuple[str, ...], keep: tuple[str, ...] = ()) -> DataFrame:
    """The named dummies and standardised columns of each row."""
    flags = dummies(stats.levels)
    return impute(frame, stats.price_mean).select(*keep, *[flags[c] if c in flags else scaled(stats, c) for c in features])


def coded_categories(frame: DataFrame, sex_col: str = "sex", age_col: str = "age_group", star_col: str = "star_level") -> DataFrame:
    """Sex and age band as codes, star level under the model's name."""
    return (
        frame.withColumn("sex", code_lookup(F.col(sex_col), C.SEX_CODES).cast("int"))
        .withColumn("age_group", code_lookup(F.col(age_col), C.AGE_BAND_CODES).cast("int"))
        .withColumn("star_level", F.col(star_col).cast("int"))
    )
