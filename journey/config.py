"""Dates, windows and business constants of the training and scoring runs.

All dates are parameters: the defaults describe the July 2023 training month and the 2023-08-10
scoring day, and a daily re-run passes its own run date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Product classes as stored in the product dimension: vacation product, single-resource product.
VACATION = "度假产品"
SINGLE_RESOURCE = "单资源产品"
# Product type that always counts as a single resource (a ticket).
TICKET = "门票"

# Distribution channels that are direct sales.
DIRECT_SALES = (0, 3, 4, 5)

# Customer id range of registered members; anything outside is an anonymous device id.
MIN_CUSTOMER_ID = 1
MAX_CUSTOMER_ID = 1_000_000_001

# Attribute names of the attribute-value profile table.
ATTR_SEX = "性别"
ATTR_AGE = "年龄"
ATTR_AGE_BAND = "年龄段"
ATTR_PHONE = "手机号"
ATTR_PROVINCE = "所在省"
ATTR_CITY = "所在城市"

# Call-centre values: a connected call, and the inbound direction.
CALL_CONNECTED = "通话"
CALL_INBOUND = "呼入"
# Marker carried by online-service texts that the customer sent.
CUSTOMER_SENT_MARKER = "客人发送消息"

# Keywords that mark a chat message as mentioning a vacation product.
VACATION_KEYWORDS = ("商旅", "跟团", "自驾", "自助", "目的地服务", "签证", "团队", "定制", "游轮", "旅拍", "游", "团")
# Keywords that mark a chat message as mentioning a single-resource product.
SINGLE_KEYWORDS = ("火车票", "机票", "酒店", "百货", "用车服务", "高铁", "票", "硬座", "软卧", "卧铺", "航班")

# Sex and age-band codes used by the model.
SEX_CODES = {"男": 1, "女": 0}
AGE_BAND_CODES = {"0~15岁": 1, "16~25岁": 2, "26~35岁": 3, "36~45岁": 4, "大于46岁": 5}

# Contact channels of the communication tables, with their numeric ids.
CHANNEL_PHONE = 1
CHANNEL_ROBOT = 2
CHANNEL_WORKCHAT = 3
CHANNEL_SERVICECHAT = 4


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def dt_key(d: dt.date) -> str:
    """Warehouse partition key ``yyyyMMdd`` of a date."""
    return d.strftime("%Y%m%d")


@dataclass(frozen=True)
class TrainingConfig:
    """The training month: which orders form the spine and which activity they look back on."""

    snapshot: str = "20230731"
    order_start: dt.date = field(default_factory=lambda: day("2023-07-01"))
    activity_start: dt.date = field(default_factory=lambda: day("2023-06-15"))
    activity_end: dt.date = field(default_factory=lambda: day("2023-07-31"))
    call_order_start: dt.date = field(default_factory=lambda: day("2023-06-01"))
    lookback_days: int = 15

    @property
    def activity_dt_range(self) -> tuple[str, str]:
        return dt_key(self.activity_start), dt_key(self.activity_end)


@dataclass(frozen=True)
class ScoringConfig:
    """One scoring day: customers active the day before are scored for ``score_date``."""

    score_date: dt.date = field(default_factory=lambda: day("2023-08-10"))
    lookback_days: int = 15
    snapshot: str | None = None
    call_order_start: dt.date | None = None
    # Leave out signatures and complaints from the score date on, which a later snapshot also holds.
    as_known_then: bool = False

    @property
    def active_date(self) -> dt.date:
        return self.score_date - dt.timedelta(days=1)

    @property
    def window_start(self) -> dt.date:
        return self.score_date - dt.timedelta(days=self.lookback_days)

    @property
    def window_end(self) -> dt.date:
        return self.active_date

    @property
    def window_dt_range(self) -> tuple[str, str]:
        return dt_key(self.window_start), dt_key(self.window_end)

    @property
    def order_snapshot(self) -> str:
        return self.snapshot or dt_key(self.score_date)

    @property
    def calls_order_start(self) -> dt.date:
        return self.call_order_start or (self.window_start - dt.timedelta(days=30))


@dataclass(frozen=True)
class ForestConfig:
    """How the conversion forest is trained."""

    seed: int = 42
    trees: int = 100
    max_depth: int = 30
    node_memory_mb: int = 2048
    most_training_rows: int = 5_000_000
    # Trees times training rows of one fit, whose trees are all in the memory of Spark's driver.
    tree_rows_at_once: int = 2_000_000


@dataclass(frozen=True)
class RunConfig:
    training: TrainingConfig = field(default_factory=TrainingConfig)
    scoring: ScoringConfig = field(default_factory=ScoringConfig)
