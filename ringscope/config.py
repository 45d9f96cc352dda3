"""Rules, weights and thresholds of the ring detector.

Weights are kept in whole hundredths (or tenths for the prototype) so that
threshold tests on sums are exact integer comparisons instead of sums of
doubles that pass or fail by rounding.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class KeyRule:
    """One linking key: pairs of members sharing a value of `key` whose row
    passes `gate > threshold` earn `points` hundredths of identity."""

    key: str
    gate: str
    threshold: float
    points: int

    @property
    def weight(self) -> float:
        return self.points / 100.0


# The eleven linking rules: key column, gate column, gate threshold, weight
# in hundredths. The address prefix and the name are gated on their scaled
# fan-out; every other key on its raw fan-out.
IDENTITY_RULES: tuple[KeyRule, ...] = (
    KeyRule("device_id", "devmemnum", 2, 40),
    KeyRule("recept_phone", "phonememnum", 2, 30),
    KeyRule("ip", "ipmemnum", 2, 20),
    KeyRule("recept_address_same", "sameaddressmemnum_scaled", 1, 15),
    KeyRule("recept_name", "namememnum_scaled", 1, 5),
    KeyRule("device_name", "devicenamenum", 2, 20),
    KeyRule("device_phone", "devicephonenum", 2, 20),
    KeyRule("device_address", "deviceaddressnum", 2, 20),
    KeyRule("ip_phone", "ipphonenum", 2, 15),
    KeyRule("ip_name", "ipnamenum", 2, 15),
    KeyRule("ip_address", "ipaddressnum", 2, 15),
)

# Smallest identity score a pair needs to be kept, in hundredths.
MIN_IDENTITY_POINTS = 15


@dataclass(frozen=True)
class GapRule:
    """A behaviour bonus: `points` when |a - b| of `column` is below `limit`.

    For time columns the limit is in seconds and a NULL on either side fails.
    """

    column: str
    limit: float
    points: int
    is_time: bool = False


# The twelve behaviour bonuses (column, absolute gap below, hundredths).
BEHAVIOUR_RULES: tuple[GapRule, ...] = (
    GapRule("online_last_sale_time", 300, 10, is_time=True),
    GapRule("online_last_sale_amt", 10, 5),
    GapRule("register_time", 300, 15, is_time=True),
    GapRule("online_first_sale_time", 300, 10, is_time=True),
    GapRule("online_first_sale_amt", 10, 5),
    GapRule("online_total_sale_amt", 10, 15),
    GapRule("online_total_discount_amt", 10, 15),
    GapRule("coupon_last_time", 300, 5, is_time=True),
    GapRule("online_last_discount_amt", 5, 2),
    GapRule("online_first_discount_amt", 5, 1),
    GapRule("coupon_count", 3, 2),
    GapRule("coupon_last_type", 1, 1),
)


@dataclass(frozen=True)
class EdgeRule:
    """Strong edge test in hundredths: total above `total_over` and bonus
    above `bonus_over`."""

    total_over: int = 70
    bonus_over: int = 10


@dataclass(frozen=True)
class RingRule:
    """Ring filter: keep members with degree above `degree_over`, then rings
    with more than `size_over` kept members."""

    degree_over: int = 5
    size_over: int = 8


# Fan-out column that prepare_profiles pairs with each key column.
FANOUT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("ipphonenum", "ip_phone"),
    ("ipnamenum", "ip_name"),
    ("ipaddressnum", "ip_address"),
    ("devicenamenum", "device_name"),
    ("devicephonenum", "device_phone"),
    ("deviceaddressnum", "device_address"),
    ("devmemnum", "device_id"),
    ("phonememnum", "recept_phone"),
    ("sameaddressmemnum", "recept_address_same"),
    ("ipmemnum", "ip"),
    ("namememnum", "recept_name"),
)
FANOUTS: tuple[str, ...] = tuple(f for f, _ in FANOUT_COLUMNS)
FANOUT_OF_KEY: dict[str, str] = {k: f for f, k in FANOUT_COLUMNS}

# The ten composite keys: name, first part, second part. "prefix" is the
# street-level address prefix (recept_address_same).
COMPOSITE_KEYS: tuple[tuple[str, str, str], ...] = (
    ("ip_phone", "ip", "recept_phone"),
    ("ip_name", "ip", "recept_name"),
    ("ip_address", "ip", "recept_address_same"),
    ("ip_device", "ip", "device_id"),
    ("device_name", "device_id", "recept_name"),
    ("device_phone", "device_id", "recept_phone"),
    ("device_address", "device_id", "recept_address_same"),
    ("phone_address", "recept_phone", "recept_address_same"),
    ("phone_name", "recept_phone", "recept_name"),
    ("name_address", "recept_name", "recept_address_same"),
)
COMPOSITE_SEPARATOR = "|"

# Keys whose distinct-member fan-out is counted over the all-history base.
FANOUT_KEYS: tuple[str, ...] = (
    "ip",
    "device_id",
    "recept_phone",
    "recept_name",
    "recept_address_same",
) + tuple(name for name, _, _ in COMPOSITE_KEYS)

# Address prefix: the leading run of characters outside U+0030..U+0078.
ADDRESS_PREFIX_PATTERN = "^[^0-x]*"

# Event code of identity sightings in the tracking log.
IDENTITY_EVENT_CODE = "76"

# Member level that is never blocked.
VIP_LEVEL = 40


@dataclass(frozen=True)
class PrototypeRules:
    """One-stage similarity of the all-pairs prototype, in tenths."""

    equal: tuple[tuple[str, int], ...] = (
        ("device_id", 20),
        ("recept_address_detail", 10),
        ("recept_name", 10),
        ("recept_phone", 10),
        ("register_phone", 10),
        ("ip", 5),
        ("recept_address_same", 5),
    )
    # Time columns: gap at most 10 seconds.
    close_times: tuple[tuple[str, int], ...] = (
        ("register_time", 2),
        ("online_first_sale_time", 1),
        ("online_last_sale_time", 1),
        ("first_acquire_time", 1),
        ("last_acquire_time", 1),
    )
    time_limit_s: int = 10
    # Numeric columns: gap below 10.
    close_values: tuple[tuple[str, int], ...] = (
        ("online_total_need_amt", 3),
        ("mean_goods_price", 2),
        ("mean_line_discount", 2),
    )
    value_limit: float = 10.0
    # Claim delay: gap below 10 and the smaller side at most 20.
    delay_points: int = 3
    delay_limit: float = 10.0
    delay_small: float = 20.0
    # Mean coupon type: gap at most 10.
    coupon_type_points: int = 1
    coupon_type_limit: float = 10.0
    # Keep pairs scoring above this many tenths.
    keep_over: int = 20


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one daily run."""

    day: dt.date = dt.date(2018, 4, 16)
    category: str = "daily"
    window_days: int = 30
    report_day: dt.date = dt.date(2018, 4, 15)
    order_identity_from_year: int = 2018
    population_cut_year: int = 2017
    min_blocklist_rows: int = 100
    max_attempts: int = 10
    ring: RingRule = field(default_factory=RingRule)
    edge: EdgeRule = field(default_factory=EdgeRule)

    @property
    def window_start(self) -> dt.date:
        return self.day - dt.timedelta(days=self.window_days)
