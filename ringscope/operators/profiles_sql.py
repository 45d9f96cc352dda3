"""DuckDB SQL stating what the profile-preparation queries return.

The source tables are views under their own names. Times are compared and
returned as UTC wall-clock timestamps (``timezone('UTC', t)``). Each query
constant is a WITH clause of the steps it needs followed by its result.
"""

from __future__ import annotations


def clean(x: str) -> str:
    """SQL for NULL-when-blank text."""
    return f"CASE WHEN trim({x}) <> '' THEN {x} END"


def prefix(x: str) -> str:
    """SQL for the street-level address prefix."""
    return f"nullif(regexp_extract({clean(x)}, '^[^0-x]*', 0), '')"


def with_steps(*steps: str) -> str:
    return "WITH " + ",\n".join(STEPS[s] for s in steps) + "\n"


MEMBER_FACT_SQL = """
  m.ecp_ind,
  timezone('UTC', m.online_last_sale_time) AS online_last_sale_time,
  m.online_last_sale_amt, m.online_last_discount_amt, m.online_last_need_amt,
  timezone('UTC', m.online_first_sale_time) AS online_first_sale_time,
  m.online_first_sale_amt, m.online_first_discount_amt, m.online_first_need_amt,
  m.online_total_sale_amt, m.online_total_discount_amt, m.online_total_need_amt"""

FACT_COLUMNS = (
    "ecp_ind, online_last_sale_time, online_last_sale_amt, online_last_discount_amt, online_last_need_amt, "
    "online_first_sale_time, online_first_sale_amt, online_first_discount_amt, online_first_need_amt, "
    "online_total_sale_amt, online_total_discount_amt, online_total_need_amt"
)
COMPOSITES = (
    ("ip_phone", "ip", "cp"),
    ("ip_name", "ip", "cn"),
    ("ip_address", "ip", "recept_address_same"),
    ("ip_device", "ip", "device_id"),
    ("device_name", "device_id", "cn"),
    ("device_phone", "device_id", "cp"),
    ("device_address", "device_id", "recept_address_same"),
    ("phone_address", "cp", "recept_address_same"),
    ("phone_name", "cp", "cn"),
    ("name_address", "cn", "recept_address_same"),
)
BASE_COLUMNS = (
    "member_id, register_time, ip, device_id, recept_address_detail, recept_address_same, recept_name, "
    "recept_phone, " + ", ".join(name for name, _, _ in COMPOSITES) + ", " + FACT_COLUMNS
)
FANOUTS = (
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
FANOUT_KEYS = ("ip", "device_id", "recept_phone", "recept_name", "recept_address_same") + tuple(
    name for name, _, _ in COMPOSITES
)

STEPS: dict[str, str] = {
    "sightings": """sightings AS (
  SELECT DISTINCT member_id, ip, device_id, date_trunc('second', timezone('UTC', event_time)) AS event_time
  FROM track_events
  WHERE event_code = '76' AND device_id IS NOT NULL AND trim(device_id) <> ''
)""",
    "latest_events": """latest_events AS (
  SELECT s.member_id, s.ip, s.device_id, s.event_time
  FROM sightings s
  JOIN (SELECT member_id, max(event_time) AS t FROM sightings
        WHERE member_id IS NOT NULL AND event_time IS NOT NULL GROUP BY member_id) x
    ON s.member_id = x.member_id AND s.event_time = x.t
)""",
    "order_ids": """order_ids AS (
  SELECT DISTINCT o.member_id, c.user_ip AS ip, l.device_no AS device_id, timezone('UTC', o.sale_time) AS sale_time
  FROM shop_orders o
  LEFT JOIN checkouts c ON c.order_parent_no = o.parent_order_no
  LEFT JOIN order_lines l ON l.order_no = o.order_no
  WHERE o.online_order_ind = '1' AND year(timezone('UTC', o.sale_time)) >= 2018
)""",
    "latest_orders": """latest_orders AS (
  SELECT o.member_id, o.ip, o.device_id, o.sale_time
  FROM order_ids o
  JOIN (SELECT member_id, max(sale_time) AS t FROM order_ids
        WHERE member_id IS NOT NULL AND device_id IS NOT NULL GROUP BY member_id) x
    ON o.member_id = x.member_id AND o.sale_time = x.t
  WHERE o.device_id IS NOT NULL
)""",
    "identity": """identity AS (
  SELECT DISTINCT e.member_id, coalesce(o.ip, e.ip) AS ip, coalesce(o.device_id, e.device_id) AS device_id
  FROM latest_events e LEFT JOIN latest_orders o ON o.member_id = e.member_id
)""",
    "base": f"""contacts AS (
  SELECT DISTINCT member_id, recept_address_detail, recept_name, recept_phone
  FROM shop_orders WHERE online_order_ind = '1' AND order_va_ind = '1'
),
base_parts AS (
  SELECT c.member_id, timezone('UTC', m.register_time) AS register_time,
    {clean('i.ip')} AS ip, {clean('i.device_id')} AS device_id,
    c.recept_address_detail, {prefix('c.recept_address_detail')} AS recept_address_same,
    c.recept_name, c.recept_phone, {clean('c.recept_name')} AS cn, {clean('c.recept_phone')} AS cp,
    {MEMBER_FACT_SQL}
  FROM contacts c
  LEFT JOIN identity i ON i.member_id = c.member_id
  LEFT JOIN members m ON m.member_id = c.member_id
),
base AS (
  SELECT DISTINCT member_id, register_time, ip, device_id, recept_address_detail, recept_address_same,
    recept_name, recept_phone,
    {", ".join(f"{a} || '|' || {b} AS {n}" for n, a, b in COMPOSITES)},
    {FACT_COLUMNS}
  FROM base_parts
)""",
    "fanout": """fanout AS (
  SELECT key_name, key_value, count(DISTINCT member_id) AS members FROM (
    """
    + "\n    UNION ALL ".join(
        f"SELECT member_id, '{k}' AS key_name, CAST({clean(k) if k in ('recept_phone', 'recept_name') else k} AS VARCHAR) AS key_value FROM base"
        for k in FANOUT_KEYS
    )
    + """
  ) WHERE member_id IS NOT NULL AND key_value IS NOT NULL
  GROUP BY key_name, key_value
)""",
    "coupons_by_member": """coupon_last AS (
  SELECT member_id, max(acquire_time) AS t FROM coupons WHERE acquire_time IS NOT NULL GROUP BY member_id
),
coupons_by_member AS (
  SELECT c.member_id, count(DISTINCT c.acquire_time) AS coupon_count, timezone('UTC', l.t) AS coupon_last_time,
    max(CASE WHEN c.acquire_time = l.t THEN c.coupon_type END) AS coupon_last_type
  FROM coupons c JOIN coupon_last l ON l.member_id = c.member_id
  WHERE c.acquire_time IS NOT NULL
  GROUP BY c.member_id, l.t
)""",
    "profiles": f"""recent AS (
  SELECT DISTINCT member_id, recept_name, recept_address_detail, recept_phone
  FROM shop_orders
  WHERE online_order_ind = '1' AND order_va_ind = '1' AND member_id IS NOT NULL
    AND CAST(timezone('UTC', sale_time) AS DATE) >= DATE '2018-03-17'
),
active AS (
  SELECT DISTINCT b.member_id, b.register_time, b.ip, b.device_id,
    {clean('b.recept_address_detail')} AS recept_address_detail, b.recept_address_same,
    {clean('b.recept_name')} AS recept_name, {clean('b.recept_phone')} AS recept_phone,
    {", ".join(f"b.{n}" for n, _, _ in COMPOSITES)},
    b.ecp_ind, b.online_last_sale_time,
    coalesce(b.online_last_sale_amt, 0) AS online_last_sale_amt,
    coalesce(b.online_last_discount_amt, 0) AS online_last_discount_amt,
    coalesce(b.online_last_need_amt, 0) AS online_last_need_amt,
    b.online_first_sale_time,
    coalesce(b.online_first_sale_amt, 0) AS online_first_sale_amt,
    coalesce(b.online_first_discount_amt, 0) AS online_first_discount_amt,
    coalesce(b.online_first_need_amt, 0) AS online_first_need_amt,
    coalesce(b.online_total_sale_amt, 0) AS online_total_sale_amt,
    coalesce(b.online_total_discount_amt, 0) AS online_total_discount_amt,
    coalesce(b.online_total_need_amt, 0) AS online_total_need_amt,
    coalesce(c.coupon_count, 0) AS coupon_count, c.coupon_last_time,
    coalesce(c.coupon_last_type, 0) AS coupon_last_type
  FROM base b
  LEFT JOIN coupons_by_member c ON c.member_id = b.member_id
  WHERE EXISTS (SELECT 1 FROM recent r WHERE r.member_id = b.member_id AND r.recept_name = b.recept_name
                AND r.recept_address_detail = b.recept_address_detail AND r.recept_phone = b.recept_phone)
),
profiles AS (
  SELECT a.*,
    {", ".join(
        f"CASE WHEN a.{k} IS NOT NULL THEN f_{f}.members WHEN a.device_id IS NOT NULL THEN f_devfb.members "
        f"WHEN a.recept_phone IS NOT NULL THEN f_phfb.members ELSE 0 END AS {f}"
        for f, k in FANOUTS)}
  FROM active a
  {" ".join(f"LEFT JOIN fanout f_{f} ON f_{f}.key_name = '{k}' AND f_{f}.key_value = CAST(a.{k} AS VARCHAR)" for f, k in FANOUTS)}
  LEFT JOIN fanout f_devfb ON f_devfb.key_name = 'device_id' AND f_devfb.key_value = a.device_id
  LEFT JOIN fanout f_phfb ON f_phfb.key_name = 'recept_phone' AND f_phfb.key_value = a.recept_phone
)""",
    "profile_orders": f"""profile_orders AS (
  SELECT o.* FROM shop_orders o
  WHERE o.online_order_ind = '1' AND o.order_va_ind = '1'
    AND EXISTS (SELECT 1 FROM profiles p WHERE p.member_id = o.member_id
                AND p.recept_name = {clean('o.recept_name')}
                AND p.recept_address_detail = {clean('o.recept_address_detail')}
                AND p.recept_phone = {clean('o.recept_phone')})
)""",
}

PREP = ("sightings", "latest_events", "order_ids", "latest_orders", "identity", "base")

TRACKING_IDENTITY_SQL = (
    with_steps("sightings")
    + """SELECT member_id, ip, device_id, event_time, CAST(event_time AS DATE) AS event_date,
  CAST(hour(event_time) AS INTEGER) AS event_hour, CAST(minute(event_time) AS INTEGER) AS event_minute
FROM sightings"""
)
LATEST_EVENT_IDENTITY_SQL = with_steps("sightings", "latest_events") + "SELECT * FROM latest_events"
ORDER_IDENTITY_SQL = with_steps("order_ids") + "SELECT * FROM order_ids"
LATEST_ORDER_IDENTITY_SQL = with_steps("order_ids", "latest_orders") + "SELECT * FROM latest_orders"
RESOLVE_IDENTITY_SQL = with_steps(*PREP[:5]) + "SELECT * FROM identity"
ADDRESS_PREFIX_SQL = f"""SELECT recept_address_detail, {prefix('recept_address_detail')} AS prefix
FROM (SELECT DISTINCT recept_address_detail FROM shop_orders)"""
MEMBER_BASE_SQL = with_steps(*PREP) + f"SELECT {BASE_COLUMNS} FROM base"
COUPON_SUMMARY_SQL = with_steps("coupons_by_member") + "SELECT * FROM coupons_by_member"
KEY_FANOUT_SQL = with_steps(*PREP, "fanout") + "SELECT * FROM fanout"
PROFILE_COLUMNS = (
    BASE_COLUMNS + ", coupon_count, coupon_last_time, coupon_last_type, " + ", ".join(f for f, _ in FANOUTS)
)
PREPARE_PROFILES_SQL = with_steps(*PREP, "fanout", "coupons_by_member", "profiles") + f"SELECT {PROFILE_COLUMNS} FROM profiles"
PROFILE_ORDERS_SQL = (
    with_steps(*PREP, "fanout", "coupons_by_member", "profiles", "profile_orders")
    + """SELECT order_no, parent_order_no, member_id, timezone('UTC', sale_time) AS sale_time, online_order_ind,
  order_va_ind, order_valid_ind, recept_name, recept_phone, recept_address_detail, order_source, order_type,
  sale_money_sum, discount_money_sum, need_money, ticket_money
FROM profile_orders"""
)
MEMBER_POPULATION_SQL = """SELECT CAST(year(timezone('UTC', register_time)) AS INTEGER) AS year, 99 AS month,
  count(DISTINCT member_id) AS members
FROM members WHERE register_time IS NOT NULL AND year(timezone('UTC', register_time)) <= 2017
GROUP BY 1
UNION ALL
SELECT CAST(year(timezone('UTC', sale_time)) AS INTEGER), CAST(month(timezone('UTC', sale_time)) AS INTEGER),
  count(DISTINCT member_id)
FROM shop_orders WHERE sale_time IS NOT NULL AND year(timezone('UTC', sale_time)) > 2017
GROUP BY 1, 2"""
MEMBER_ALLOWLIST_SQL = """SELECT DISTINCT * FROM (
  SELECT a.white_phone, o.member_id FROM shop_orders o JOIN phone_allowlist a ON a.white_phone = o.recept_phone
  UNION ALL
  SELECT a.white_phone, m.member_id FROM members m JOIN phone_allowlist a ON a.white_phone = m.mobile
  UNION ALL
  SELECT mobile, member_id FROM members WHERE member_level_id = 40
)"""
ORDER_CONTACTS_SQL = (
    with_steps("order_ids")
    + f"""SELECT DISTINCT o.member_id, i.ip, i.device_id, o.recept_name, o.recept_address_detail,
  {prefix('o.recept_address_detail')} AS recept_address_same, s.recept_phone, m.ecp_ind
FROM shop_orders o
JOIN order_ids i ON i.member_id = o.member_id AND i.sale_time = timezone('UTC', o.sale_time)
JOIN members m ON m.member_id = o.member_id
JOIN sub_orders s ON s.order_no = o.order_no
WHERE o.online_order_ind = '1'"""
)
MEMBER_MODEL_FEATURES_SQL = """SELECT DISTINCT m.member_id, CAST(m.member_level_id AS BIGINT) AS member_level_id,
  CAST(m.ecp_ind AS BIGINT) AS ecp_ind, timezone('UTC', m.register_time) AS register_time,
  CAST(floor(epoch(m.online_last_sale_time)) AS BIGINT) AS online_last_sale_time,
  CAST(floor(epoch(m.online_first_sale_time)) AS BIGINT) AS online_first_sale_time,
  CAST(m.online_first_sale_amt AS DOUBLE) AS online_first_sale_amt,
  CAST(m.online_first_discount_amt AS DOUBLE) AS online_first_discount_amt,
  CAST(m.online_last_sale_amt AS DOUBLE) AS online_last_sale_amt,
  CAST(m.online_last_discount_amt AS DOUBLE) AS online_last_discount_amt,
  CAST(m.online_total_sale_amt AS DOUBLE) AS online_total_sale_amt,
  CAST(m.online_total_discount_amt AS DOUBLE) AS online_total_discount_amt,
  c.claim_delay_s, c.coupon_codes
FROM members m
JOIN (SELECT member_id,
        avg(floor(epoch(acquire_time)) - floor(epoch(create_time))) AS claim_delay_s,
        CAST(count(DISTINCT coupon_code) AS DOUBLE) AS coupon_codes
      FROM coupons GROUP BY member_id) c ON c.member_id = m.member_id"""
DISCOUNT_RATIO_SQL = """SELECT DISTINCT o.member_id, o.order_no, timezone('UTC', o.sale_time) AS sale_time, o.need_money,
  m.online_total_discount_amt, m.online_last_need_amt,
  CASE WHEN m.online_last_need_amt IS NULL OR m.online_last_need_amt = 0 THEN NULL
       ELSE CAST(m.online_total_discount_amt AS DOUBLE) / CAST(m.online_last_need_amt AS DOUBLE) END AS ratio
FROM shop_orders o JOIN members m ON m.member_id = o.member_id
WHERE o.online_order_ind = '1' AND o.order_va_ind = '1'"""

ORACLE_SQL: dict[str, str] = {
    "tracking_identity": TRACKING_IDENTITY_SQL,
    "latest_event_identity": LATEST_EVENT_IDENTITY_SQL,
    "order_identity": ORDER_IDENTITY_SQL,
    "latest_order_identity": LATEST_ORDER_IDENTITY_SQL,
    "resolve_identity": RESOLVE_IDENTITY_SQL,
    "address_prefix": ADDRESS_PREFIX_SQL,
    "member_base": MEMBER_BASE_SQL,
    "coupon_summary": COUPON_SUMMARY_SQL,
    "key_fanout": KEY_FANOUT_SQL,
    "prepare_profiles": PREPARE_PROFILES_SQL,
    "profile_orders": PROFILE_ORDERS_SQL,
    "member_population": MEMBER_POPULATION_SQL,
    "member_allowlist": MEMBER_ALLOWLIST_SQL,
    "order_contacts": ORDER_CONTACTS_SQL,
    "member_model_features": MEMBER_MODEL_FEATURES_SQL,
    "discount_ratio": DISCOUNT_RATIO_SQL,
}
