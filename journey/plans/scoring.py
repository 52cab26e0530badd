"""The per-customer scoring table of one day, built from the customers active the day before.

The same look-back building blocks as training are used with a one-row-per-customer spine and a
fixed window ending the day before the score day.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journey import config as C
from journey.operators import browsing, cohort, communication, profile
from journey.plans.prep import NUMERIC_35
from journey.plans.training import decision_days, materialise
from journey.sources.tables import Sources, joined_by_key

SCORING_MART_COLS = (
    "cust_id", "cust_level", "cust_type", "sex", "age_group", "access_channel_cnt", "executed_orders_count",
    "complaint_orders_count", "decision_time", "browsing_days", "pv_daily_avg", "browsing_time",
    "browsing_time_daily_avg", "browsing_products_cnt", "browsing_products_cnt_daily_avg", "lowest_price_avg",
    "browsing_vac_prd_cnt", "browsing_single_prd_cnt", "collect_coupons_cnt", "comm_days", "call_pct", "robot_pct",
    "officewx_pct", "channels_cnt", "calls_freq", "active_calls_freq", "chats_freq_daily_avg", "active_chats_freq",
    "active_chats_pct", "vac_mention_num", "single_mention_num",
)
# A model may also read what the scoring table itself doesn't have, such as total page views.
MODEL_COLS = (*SCORING_MART_COLS, *(c for c in NUMERIC_35 if c not in SCORING_MART_COLS))


class ScoringRun:
    """All scoring steps of one score day over one set of sources."""

    def __init__(self, src: Sources, cfg: C.ScoringConfig = C.ScoringConfig(), reuse: bool = True):
        self.src = src
        self.cfg = cfg
        self.reuse = reuse

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return materialise(df, name) if self.reuse else df

    @cached_property
    def cohort(self) -> DataFrame:
        return joined_by_key(self._keep(cohort.active_cohort(self.src, self.cfg.active_date), "active_cohort"))

    @cached_property
    def profile(self) -> DataFrame:
        return self._keep(profile.scoring_profile(self.src, self.cohort), "scoring_profile")

    def history(self) -> DataFrame:
        return cohort.pit_history(self.src, self.cohort, self.cfg)

    @cached_property
    def browse(self) -> DataFrame:
        return browsing.scoring_browse(self.cohort, self.src, self.cfg)

    @cached_property
    def contact_days(self) -> DataFrame:
        dt_from, dt_to = self.cfg.window_dt_range
        found = communication.contact_days(
            self.src,
            self.cohort,
            joined_by_key(self.profile.select("cust_id", "tel_num")),
            dt_from,
            dt_to,
            self.cfg.order_snapshot,
            self.cfg.calls_order_start,
        )
        # A record can arrive in the window and still be of an earlier day.
        return found.where(F.col("comm_date").between(self.cfg.window_start, self.cfg.window_end))

    @cached_property
    def contact(self) -> DataFrame:
        """Per active customer, contact metrics over every record of the window."""
        metrics = communication.contact_metrics(self.contact_days, ["cust_id"])
        return communication.fill_contact(self.cohort.select("cust_id"), metrics, ["cust_id"])

    def behaviour(self) -> DataFrame:
        """Browsing and contact metrics of the window plus decision time to the score day."""
        joined = self.browse.join(self.contact.drop("comm_flag"), "cust_id")
        return joined.withColumn(
            "decision_time",
            decision_days(F.lit(self.cfg.score_date), F.col("first_operate_date"), F.col("first_create_time")),
        )

    def mart(self) -> DataFrame:
        """The 31-column scoring table."""
        return self.model_inputs().select(*SCORING_MART_COLS)

    def model_inputs(self) -> DataFrame:
        """What the model reads: profile, order history, behaviour; staff, distributors, scalpers excluded."""
        prof = self.profile.where(
            (F.col("is_inside_staff") == 0) & (F.col("is_distribution") == 0) & (F.col("is_scalper") == 0)
        )
        hist = joined_by_key(self.history())
        joined = prof.join(hist, "cust_id", "left").join(self.behaviour(), "cust_id", "left")
        out = []
        for c in MODEL_COLS:
            if c in ("executed_orders_count", "complaint_orders_count"):
                out.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
            else:
                out.append(F.col(c))
        return joined.select(*out)

    def labels(self) -> DataFrame:
        """Out-of-time label of every scored customer."""
        scored = cohort.scored_customers(self.cohort, self.src.cust_attrs)
        return cohort.next_day_label(self.src, scored, self.cfg)
