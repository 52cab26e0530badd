"""The per-order training mart: order base, profile, history, browsing and contact metrics.

``TrainingRun`` builds each step once per run as a lazy DataFrame; steps that feed several later
steps (the spine and the cohort) are written once as parquet tables in the shared folder, so later
joins read a small written table instead of re-planning the whole lineage.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.operators import browsing, communication, orders, profile
from journey.session import run_dir
from journey.sources.tables import Sources, joined_by_key

MART_COLS = (
    "cust_id", "order_id", "create_time", "executed_date", "executed_flag", "order_date", "route_id",
    "producttype_class_name", "star_level", "complaint_flag", "complaint_time", "cust_type", "sex", "age_group",
    "user_province", "user_city", "access_channel_cnt", "executed_orders_count", "complaint_orders_count",
    "decision_time", "browsing_flag", "first_operate_date", "browsing_days", "pv", "pv_daily_avg", "browsing_time",
    "browsing_time_daily_avg", "browsing_products_cnt", "browsing_products_cnt_daily_avg", "lowest_price_avg",
    "browsing_vac_prd_cnt", "browsing_single_prd_cnt", "collect_coupons_cnt", "comm_flag", "first_create_time",
    "comm_days", "comm_freq", "comm_freq_daily_avg", "call_pct", "robot_pct", "officewx_pct", "chat_pct",
    "channels_cnt", "comm_time", "comm_time_daily_avg", "calls_freq", "calls_freq_daily_avg", "active_calls_freq",
    "active_calls_pct", "chats_freq", "chats_freq_daily_avg", "active_chats_freq", "active_chats_pct",
    "vac_mention_num", "single_mention_num",
)


def materialise(df: DataFrame, name: str = "step") -> DataFrame:
    """Cut the lineage of a reused step by writing it as a table in the shared folder.

    A parquet write computes the step once (a reliable ``checkpoint`` of an uncached frame computes
    it twice), survives the loss of executors, and lets readers prune columns and size joins from
    the written files.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def decision_days(order_date, first_view, first_contact):
    """Days from the earliest of first view and first contact to the order date; 0 when neither."""
    return F.coalesce(F.datediff(order_date, F.least(first_view, first_contact)), F.lit(0)).cast("int")


class TrainingRun:
    """All training steps of one month over one set of sources."""

    def __init__(self, src: Sources, cfg: C.TrainingConfig = C.TrainingConfig(), reuse: bool = True):
        self.src = src
        self.cfg = cfg
        self.reuse = reuse

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialise(df, name) if self.reuse else df

    @cached_property
    def base(self) -> DataFrame:
        return joined_by_key(self._keep(orders.order_base(self.src, self.cfg), "order_base"))

    @cached_property
    def cohort(self) -> DataFrame:
        return joined_by_key(self._keep(orders.cohort_ids(self.base), "cohort_ids"))

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(profile.customer_profile(self.src, self.cohort), "customer_profile")

    @cached_property
    def history(self) -> DataFrame:
        return orders.order_history(self.base, self.cfg.lookback_days)

    def browse_detail(self) -> DataFrame:
        return browsing.browse_detail(self.base, self.cohort, self.src, self.cfg)

    @cached_property
    def browse(self) -> DataFrame:
        return browsing.browse_metrics(self.base, self.cohort, self.src, self.cfg)

    @cached_property
    def phones(self) -> DataFrame:
        return joined_by_key(self.profile.select("cust_id", "tel_num"))

    def daily_calls(self) -> DataFrame:
        classes = communication.call_order_classes(
            self.src.tour_orders, self.src.route_products, self.cfg.snapshot, self.cfg.call_order_start
        )
        return communication.call_daily(self.src.phone_calls, self.phones, classes, *self.cfg.activity_dt_range)

    def daily_robot(self) -> DataFrame:
        return communication.robot_daily(self.src.robot_calls, self.cohort, *self.cfg.activity_dt_range)

    def daily_workchat(self) -> DataFrame:
        return communication.workchat_daily(self.src.chat_messages, self.cohort, *self.cfg.activity_dt_range)

    def daily_servicechat(self) -> DataFrame:
        return communication.servicechat_daily(self.src.chat_messages, self.cohort, *self.cfg.activity_dt_range)

    @cached_property
    def contact_days(self) -> DataFrame:
        return communication.contact_days(
            self.src, self.cohort, self.phones, *self.cfg.activity_dt_range, self.cfg.snapshot, self.cfg.call_order_start
        )

    @cached_property
    def spine(self) -> DataFrame:
        return self.base.select("cust_id", "order_id", "executed_date", "executed_flag", "order_date")

    def communication_detail(self) -> DataFrame:
        return communication.communication_detail(self.spine, self.contact_days, self.cfg.lookback_days)

    @cached_property
    def contact(self) -> DataFrame:
        return communication.communication_metrics(self.spine, self.contact_days, self.cfg.lookback_days)

    def decision_time(self) -> DataFrame:
        first = communication.first_contact(self.spine, self.contact_days, self.cfg.lookback_days)
        b = self.browse.select("order_id", "first_operate_date")
        return (
            self.base.select("order_id", "cust_id", "order_date")
            .join(b, "order_id", "left")
            .join(first, "order_id", "left")
            .select(
                "order_id",
                "cust_id",
                "order_date",
                decision_days(F.col("order_date"), F.col("first_operate_date"), F.col("first_contact")).alias(
                    "decision_time"
                ),
            )
        )

    def mart(self) -> DataFrame:
        """The 55-column training mart; staff, distributors and scalpers excluded."""
        prof = self.profile.where(
            (F.col("is_inside_staff") == 0) & (F.col("is_distribution") == 0) & (F.col("is_scalper") == 0)
        ).select("cust_id", "cust_type", "sex", "age_group", "user_province", "user_city", "access_channel_cnt")
        hist = self.history.select("order_id", "executed_orders_count", "complaint_orders_count")
        br = self.browse.drop("cust_id", "order_date")
        co = self.contact.drop("cust_id", "executed_date", "executed_flag", "order_date")
        joined = (
            self.base.join(prof, "cust_id")
            .join(hist, "order_id", "left")
            .join(br, "order_id", "left")
            .join(co, "order_id", "left")
            .withColumn(
                "decision_time",
                decision_days(F.col("order_date"), F.col("first_operate_date"), F.col("first_create_time")),
            )
        )
        return joined.select(*MART_COLS)
