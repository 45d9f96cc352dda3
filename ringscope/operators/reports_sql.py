"""DuckDB SQL stating what the blocklist, report and audit queries return,
built on the steps of :mod:`detection_sql` for the default run (day
2018-04-16, report day 2018-04-15, category 'daily')."""

from __future__ import annotations

from ringscope.config import COMPOSITE_KEYS, IDENTITY_RULES
from ringscope.operators.detection_sql import ALL_STEPS, BASE_CHAIN, GRAPH, SCORING
from ringscope.operators.profiles_sql import BASE_COLUMNS, FANOUTS, MEMBER_ALLOWLIST_SQL, PROFILE_COLUMNS

PARTS = "registertime_score, deviceid_score, saletime_score, needmoney_score, discountmoney_score"
SUSPECT_COLUMNS = (
    "circle_id, circle_size, score, member_id, ip, device_id, recept_address_detail, recept_name, recept_phone, "
    f"register_time, {PARTS}, level"
)
BLOCKLIST_COLUMNS = (
    "member_id, recept_phone, recept_name, recept_address_detail, ip, device_id, register_time, circle_id, "
    "circle_size, level"
)


def _exempt(alias: str) -> str:
    tests = " OR ".join(
        f"(e.{c} <> '' AND e.{c} = {alias}.{c})"
        for c in ("recept_phone", "member_id", "recept_address_detail", "device_id")
    )
    return f"NOT EXISTS (SELECT 1 FROM exemptions e WHERE {tests})"


REPORT_STEPS: dict[str, str] = {
    "suspects": f"""suspects AS (
  SELECT s.circle_id, s.circle_size, s.score, CAST(s.circle_memberid AS VARCHAR) AS member_id, s.ip, s.device_id,
    o.recept_address_detail, o.recept_name, o.recept_phone, s.register_time, {", ".join("s." + p.strip() for p in PARTS.split(","))},
    CASE WHEN m.ecp_ind = 0 THEN 'severe' ELSE 'high' END AS level
  FROM member_scores s
  LEFT JOIN shop_orders o ON o.member_id = s.circle_memberid
  LEFT JOIN members m ON m.member_id = s.circle_memberid
)""",
    "allowed": f"""member_allowlist AS ({MEMBER_ALLOWLIST_SQL}),
allowed AS (
  SELECT * FROM suspects s
  WHERE s.level = 'severe' AND s.recept_phone IS NOT NULL AND s.member_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM phone_allowlist a WHERE a.white_phone = s.recept_phone)
    AND NOT EXISTS (SELECT 1 FROM member_allowlist w WHERE CAST(w.member_id AS VARCHAR) = s.member_id)
)""",
    "exempted": f"""exempted AS (SELECT * FROM allowed a WHERE {_exempt('a')})""",
    "published": f"""published AS (
  SELECT DISTINCT member_id, recept_phone, recept_name, recept_address_detail, ip, device_id,
    strftime(register_time, '%Y-%m-%d %H:%M:%S') AS register_time, circle_id, circle_size, level
  FROM exempted
)""",
    "line_details": """line_details AS (
  SELECT DISTINCT o.order_no, o.member_id, o.recept_name, o.recept_phone, o.recept_address_detail, l.goods_name,
    l.goods_code, l.item_amount, CAST(l.sale_price * l.sale_sum - l.item_amount AS DECIMAL(18, 2)) AS detailorder_discount,
    l.sale_sum AS goods_salesum, l.order_detail_no, o.sale_money_sum, o.discount_money_sum, o.need_money,
    timezone('UTC', o.sale_time) AS sale_time, o.order_source, o.order_type
  FROM profile_orders o JOIN order_lines l ON l.order_no = o.order_no
  WHERE CAST(timezone('UTC', o.sale_time) AS DATE) = DATE '2018-04-15'
)""",
    "population": """population AS (
  SELECT CAST(year(timezone('UTC', register_time)) AS INTEGER) AS year, 99 AS month, count(DISTINCT member_id) AS members
  FROM members WHERE register_time IS NOT NULL AND year(timezone('UTC', register_time)) <= 2017 GROUP BY 1
  UNION ALL
  SELECT CAST(year(timezone('UTC', sale_time)) AS INTEGER), CAST(month(timezone('UTC', sale_time)) AS INTEGER),
    count(DISTINCT member_id)
  FROM shop_orders WHERE sale_time IS NOT NULL AND year(timezone('UTC', sale_time)) > 2017 GROUP BY 1, 2
)""",
    "ring_facts_small": """rings_small AS (
  SELECT k.ring_id, s.ring_size, k.member_id FROM kept k
  JOIN (SELECT ring_id, count(*) AS ring_size FROM kept GROUP BY ring_id HAVING count(*) > 10) s ON s.ring_id = k.ring_id
)""",
}

STEPS = {**ALL_STEPS, **REPORT_STEPS}


def with_chain(*steps: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(STEPS[s] for s in BASE_CHAIN + steps) + "\n"


BLOCK = SCORING + ("suspects", "allowed", "exempted", "published")

SUSPECT_LEVELS_SQL = with_chain(*SCORING, "suspects") + f"SELECT {SUSPECT_COLUMNS} FROM suspects"
APPLY_ALLOWLISTS_SQL = with_chain(*SCORING, "suspects", "allowed") + f"SELECT {SUSPECT_COLUMNS} FROM allowed"
APPLY_EXEMPTIONS_SQL = with_chain(*BLOCK[:-1]) + f"SELECT {SUSPECT_COLUMNS} FROM exempted"
PUBLISH_BLOCKLIST_SQL = with_chain(*BLOCK) + f"SELECT {BLOCKLIST_COLUMNS} FROM published"
REPUBLISH_BLOCKLIST_SQL = with_chain(*BLOCK) + f"SELECT DISTINCT {BLOCKLIST_COLUMNS} FROM published p WHERE {_exempt('p')}"
OUTPUT_GATE_SQL = with_chain(*BLOCK) + "SELECT count(*) AS rows, count(*) > 100 AS ok FROM published"
ORDER_LINE_DETAILS_SQL = with_chain("line_details") + "SELECT * FROM line_details"
DAILY_SUSPECTS_SQL = with_chain(*SCORING) + """SELECT DISTINCT s.circle_id, s.circle_size, s.score,
  s.circle_memberid AS member_id, s.register_time, s.ip, s.device_id, s.recept_name, p.recept_phone,
  p.recept_address_detail
FROM member_scores s JOIN profiles p ON p.ecp_ind = 0
  AND s.circle_memberid IS NOT DISTINCT FROM p.member_id AND s.register_time IS NOT DISTINCT FROM p.register_time
  AND s.ip IS NOT DISTINCT FROM p.ip AND s.device_id IS NOT DISTINCT FROM p.device_id
  AND s.recept_name IS NOT DISTINCT FROM p.recept_name"""
INTERCEPTED_ORDERS_SQL = with_chain(*BLOCK, "line_details") + """SELECT DISTINCT b.circle_id, b.circle_size,
  l.member_id, b.device_id, coalesce(l.order_no, a.order_no) AS order_no, l.recept_name, l.recept_phone,
  l.recept_address_detail, l.goods_name, l.goods_code, l.item_amount, l.detailorder_discount, l.goods_salesum,
  l.order_detail_no, l.sale_money_sum, l.discount_money_sum, l.need_money, l.sale_time, l.order_source,
  l.order_type, a.abn_log_record, a.follow_up_action
FROM abnormal_orders a
LEFT JOIN line_details l ON l.order_no = a.order_no
LEFT JOIN published b ON b.member_id = CAST(l.member_id AS VARCHAR)
WHERE a.abn_code = '123' AND CAST(timezone('UTC', a.create_time) AS DATE) = DATE '2018-04-15'"""
MONTHLY_STATS_SQL = with_chain(*SCORING, "population") + """SELECT s.year, s.month, s.suspects, p.members,
  CAST(s.suspects AS DOUBLE) / p.members AS share, s.rings, s.max_size
FROM (SELECT 2018 AS year, 4 AS month, count(DISTINCT circle_memberid) AS suspects,
        count(DISTINCT circle_id) AS rings, max(circle_size) AS max_size FROM member_scores) s
JOIN population p ON p.year = s.year AND p.month = s.month
ORDER BY s.year, s.month"""
ADDRESS_HOTSPOTS_SQL = with_chain(*GRAPH) + """SELECT p.recept_address_same, count(DISTINCT p.member_id) AS members,
  count(DISTINCT CASE WHEN r.member_id IS NOT NULL THEN p.member_id END) AS suspects
FROM profiles p LEFT JOIN (SELECT DISTINCT member_id FROM rings) r ON r.member_id = p.member_id
WHERE p.recept_address_same IS NOT NULL GROUP BY 1"""
COHORT_COUNTS_SQL = with_chain() + """SELECT CAST(year(register_time) AS INTEGER) AS year,
  count(DISTINCT member_id) AS members FROM detector GROUP BY 1"""
SUSPECT_ORDERS_SQL = with_chain(*SCORING, "suspects", "allowed") + """SELECT DISTINCT s.circle_id,
  s.circle_memberid AS member_id, s.register_time, o.order_no, timezone('UTC', o.sale_time) AS sale_time,
  o.recept_name, o.recept_phone, o.recept_address_detail, o.need_money
FROM (SELECT DISTINCT circle_id, circle_memberid, register_time FROM member_scores) s
JOIN shop_orders o ON o.member_id = s.circle_memberid AND o.online_order_ind = '1' AND o.order_va_ind = '1'
WHERE NOT EXISTS (SELECT 1 FROM member_allowlist w WHERE w.member_id = s.circle_memberid)"""
PRIMARY_RECIPIENT_SQL = with_chain(*SCORING, "suspects") + """SELECT member_id, recept_name, uses FROM (
  SELECT member_id, recept_name, uses,
    row_number() OVER (PARTITION BY member_id ORDER BY uses DESC, recept_name) AS rn
  FROM (SELECT o.member_id, trim(o.recept_name) AS recept_name, count(DISTINCT o.order_no) AS uses
        FROM shop_orders o
        WHERE o.member_id IN (SELECT CAST(member_id AS BIGINT) FROM suspects WHERE level = 'high')
          AND length(trim(o.recept_name)) > 1 AND NOT regexp_full_match(trim(o.recept_name), '.(先生|女士)')
        GROUP BY 1, 2)
) WHERE rn = 1"""
MEMBER_FUNNEL_SQL = with_chain(*BLOCK) + """SELECT count(DISTINCT m.member_id) AS members,
  count(DISTINCT CASE WHEN b.member_id IS NULL THEN m.member_id END) AS never_bought,
  count(DISTINCT b.member_id) AS buyers,
  count(DISTINCT CASE WHEN m.ecp_ind = 0 THEN b.member_id END) AS buyers_ecp0,
  count(DISTINCT CASE WHEN m.ecp_ind IS DISTINCT FROM 0 THEN b.member_id END) AS buyers_ecp_other,
  count(DISTINCT d.member_id) AS modelled,
  count(DISTINCT k.member_id) AS blocked
FROM members m
LEFT JOIN (SELECT DISTINCT member_id FROM shop_orders WHERE online_order_ind = '1' AND order_va_ind = '1') b
  ON b.member_id = m.member_id
LEFT JOIN (SELECT DISTINCT member_id FROM detector) d ON d.member_id = m.member_id
LEFT JOIN (SELECT DISTINCT member_id FROM published) k ON k.member_id = CAST(m.member_id AS VARCHAR)"""
LEVEL_DISTRIBUTION_SQL = with_chain(*BLOCK) + """SELECT m.member_level_id, count(DISTINCT m.member_id) AS members,
  count(DISTINCT k.member_id) AS blocked
FROM members m LEFT JOIN (SELECT DISTINCT member_id FROM published) k ON k.member_id = CAST(m.member_id AS VARCHAR)
GROUP BY 1"""
RUN_OVERLAP_SQL = with_chain(*GRAPH, "ring_facts_small") + """SELECT
  (SELECT count(DISTINCT member_id) FROM rings) AS in_a,
  (SELECT count(DISTINCT member_id) FROM rings_small) AS in_b,
  (SELECT count(DISTINCT member_id) FROM rings WHERE member_id IN (SELECT member_id FROM rings_small)) AS both"""
RUN_DROPPED_SQL = with_chain(*GRAPH, "ring_facts_small") + f"""SELECT DISTINCT {PROFILE_COLUMNS} FROM profiles
WHERE member_id IN (SELECT member_id FROM rings) AND member_id NOT IN (SELECT member_id FROM rings_small)"""
KEY_COVERAGE_SQL = with_chain() + "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS key_name, count(DISTINCT CAST({k} AS VARCHAR)) AS "values",
  count(DISTINCT CASE WHEN {k} IS NOT NULL THEN member_id END) AS with_key,
  count(DISTINCT CASE WHEN {k} IS NULL THEN member_id END) AS without_key,
  count(DISTINCT CASE WHEN {k} IS NOT NULL AND {f} > 2 THEN CAST({k} AS VARCHAR) END) AS crowded_values,
  count(DISTINCT CASE WHEN {k} IS NOT NULL AND {f} > 2 THEN member_id END) AS crowded_members
FROM profiles"""
    for f, k in FANOUTS
)
TIME_PROXIMITY_SQL = with_chain("gated", "pairs", "identity_pairs", "facts") + """SELECT i.src, i.dst,
  coalesce(abs(epoch_us(a.register_time) - epoch_us(b.register_time)) < 300000000, false) AS close
FROM identity_pairs i JOIN facts a ON a.member_id = i.src JOIN facts b ON b.member_id = i.dst"""
LOOKUP_IDENTITY_SQL = with_chain(*GRAPH) + f"""SELECT {BASE_COLUMNS} FROM base
WHERE member_id IN (SELECT member_id FROM rings)"""
RING_DRILLDOWN_SQL = with_chain(*SCORING) + f"""SELECT DISTINCT s.circle_id, s.circle_size, s.score,
  {", ".join("b." + c.strip() for c in BASE_COLUMNS.split(","))}
FROM (SELECT DISTINCT circle_id, circle_size, score, circle_memberid FROM member_scores) s
JOIN base b ON b.member_id = s.circle_memberid"""
SHARED_KEY_GROUPS_SQL = with_chain() + "\nUNION ALL\n".join(
    f"""SELECT '{k}' AS key_name, {k} AS key_value, count(DISTINCT member_id) AS members,
  string_agg(CAST(member_id AS VARCHAR), ',' ORDER BY member_id) AS member_list
FROM (SELECT DISTINCT {k}, member_id FROM profiles WHERE {k} IS NOT NULL)
GROUP BY {k} HAVING count(DISTINCT member_id) >= 2"""
    for k in ("ip", "device_id")
)
ZSCORE_FANOUT_SQL = with_chain() + """SELECT v.key_name, v.key_value, v.members,
  CASE WHEN s.sd IS NULL OR s.sd = 0 THEN NULL ELSE (v.members - s.mean) / s.sd END AS z
FROM (SELECT DISTINCT k.key_name, k.key_value, f.members FROM (
        """ + "\n        UNION ALL ".join(
    f"SELECT '{n}' AS key_name, {n} AS key_value FROM profiles WHERE {n} IS NOT NULL" for n, _, _ in COMPOSITE_KEYS
) + """) k
      JOIN fanout f ON f.key_name = k.key_name AND f.key_value = k.key_value) v
JOIN (SELECT key_name, avg(members) AS mean, stddev_samp(members) AS sd FROM (
        SELECT DISTINCT k.key_name, k.key_value, f.members FROM (
        """ + "\n        UNION ALL ".join(
    f"SELECT '{n}' AS key_name, {n} AS key_value FROM profiles WHERE {n} IS NOT NULL" for n, _, _ in COMPOSITE_KEYS
) + """) k
        JOIN fanout f ON f.key_name = k.key_name AND f.key_value = k.key_value) GROUP BY key_name) s
  ON s.key_name = v.key_name"""
EDGE_SCORE_HISTOGRAM_SQL = with_chain("gated", "pairs", "identity_pairs", "facts", "behaviour") + """SELECT 'identity' AS kind,
  round(identity_points / 100.0, 2) AS score, count(*) AS n FROM identity_pairs GROUP BY 2
UNION ALL
SELECT 'total', CAST(floor((identity_points + bonus_points) / 100) AS DOUBLE), count(DISTINCT src) FROM behaviour GROUP BY 2"""
CANDIDATE_PAIR_COUNTS_SQL = with_chain("gated", "pairs") + """SELECT r.rule, coalesce(g.gated_values, 0) AS gated_values,
  coalesce(g.largest_group, 0) AS largest_group, coalesce(p.pairs, 0) AS pairs
FROM (VALUES """ + ", ".join(f"('{r.key}')" for r in IDENTITY_RULES) + """) r(rule)
LEFT JOIN (SELECT key_name, count(*) AS gated_values, max(n) AS largest_group
           FROM (SELECT key_name, value, count(DISTINCT member_id) AS n FROM gated GROUP BY 1, 2) GROUP BY 1) g
  ON g.key_name = r.rule
LEFT JOIN (SELECT key_name, count(*) AS pairs FROM pairs GROUP BY 1) p ON p.key_name = r.rule"""
RING_COUPON_FACTS_SQL = with_chain(*GRAPH) + """SELECT DISTINCT r.ring_id, r.ring_size, r.member_id, i.device_id,
  timezone('UTC', c.acquire_time) AS acquire_time, timezone('UTC', o.sale_time) AS sale_time, o.need_money,
  o.ticket_money, timezone('UTC', m.register_time) AS register_time
FROM rings r
JOIN profile_orders o ON o.member_id = r.member_id
LEFT JOIN coupons c ON c.member_id = r.member_id
LEFT JOIN identity i ON i.member_id = r.member_id
LEFT JOIN members m ON m.member_id = r.member_id"""

ORACLE_SQL: dict[str, str] = {
    "suspect_levels": SUSPECT_LEVELS_SQL,
    "apply_allowlists": APPLY_ALLOWLISTS_SQL,
    "apply_exemptions": APPLY_EXEMPTIONS_SQL,
    "publish_blocklist": PUBLISH_BLOCKLIST_SQL,
    "republish_blocklist": REPUBLISH_BLOCKLIST_SQL,
    "output_gate": OUTPUT_GATE_SQL,
    "order_line_details": ORDER_LINE_DETAILS_SQL,
    "daily_suspects": DAILY_SUSPECTS_SQL,
    "intercepted_orders": INTERCEPTED_ORDERS_SQL,
    "monthly_stats": MONTHLY_STATS_SQL,
    "address_hotspots": ADDRESS_HOTSPOTS_SQL,
    "cohort_counts": COHORT_COUNTS_SQL,
    "suspect_orders": SUSPECT_ORDERS_SQL,
    "primary_recipient": PRIMARY_RECIPIENT_SQL,
    "member_funnel": MEMBER_FUNNEL_SQL,
    "level_distribution": LEVEL_DISTRIBUTION_SQL,
    "run_overlap": RUN_OVERLAP_SQL,
    "run_dropped": RUN_DROPPED_SQL,
    "key_coverage": KEY_COVERAGE_SQL,
    "time_proximity": TIME_PROXIMITY_SQL,
    "lookup_identity": LOOKUP_IDENTITY_SQL,
    "ring_drilldown": RING_DRILLDOWN_SQL,
    "shared_key_groups": SHARED_KEY_GROUPS_SQL,
    "zscore_fanout": ZSCORE_FANOUT_SQL,
    "edge_score_histogram": EDGE_SCORE_HISTOGRAM_SQL,
    "candidate_pair_counts": CANDIDATE_PAIR_COUNTS_SQL,
    "ring_coupon_facts": RING_COUPON_FACTS_SQL,
}

LEGACY_FACTS = """legacy_facts AS (
  SELECT DISTINCT r.ring_id, r.ring_size, r.member_id, i.device_id,
    timezone('UTC', c.acquire_time) AS acquire_time, timezone('UTC', o.sale_time) AS sale_time, o.need_money,
    o.ticket_money, timezone('UTC', m.register_time) AS register_time
  FROM rings r
  JOIN profile_orders o ON o.member_id = r.member_id
  LEFT JOIN coupons c ON c.member_id = r.member_id
  LEFT JOIN identity i ON i.member_id = r.member_id
  LEFT JOIN members m ON m.member_id = r.member_id
)"""


def _legacy(raw_sql: str, raw: str, scaled: str) -> str:
    return (
        with_chain(*GRAPH)
        + f""", {LEGACY_FACTS},
raw AS ({raw_sql})
SELECT ring_id, {raw} AS raw_col, CASE WHEN max({raw}) OVER () - min({raw}) OVER () <= 1e-12 * max(abs({raw})) OVER () THEN NULL
  ELSE ({raw} - min({raw}) OVER ()) / (max({raw}) OVER () - min({raw}) OVER ()) END AS {scaled}
FROM raw""".replace("raw_col", raw)
    )


def _sod(t: str) -> str:
    return f"(hour({t}) * 3600 + minute({t}) * 60 + second({t}))"


LEGACY_REGISTER_SCORE_SQL = _legacy(
    f"""SELECT d.ring_id, log10(CAST(d.ring_size AS DOUBLE)) / ((d.devices + s.days) * CASE WHEN s.s = 0 THEN 1 ELSE s.s END)
      AS raw_register_score
    FROM (SELECT ring_id, ring_size, count(DISTINCT device_id) AS devices FROM legacy_facts
          WHERE register_time IS NOT NULL GROUP BY 1, 2) d
    JOIN (SELECT ring_id, avg(sd) AS s, count(*) AS days FROM (
            SELECT ring_id, CAST(register_time AS DATE) AS day,
              CASE WHEN count(DISTINCT member_id) = 1 THEN 9999 ELSE stddev_pop({_sod('register_time')}) END AS sd
            FROM legacy_facts WHERE register_time IS NOT NULL GROUP BY 1, 2) GROUP BY 1) s ON s.ring_id = d.ring_id""",
    "raw_register_score",
    "register_score",
)
LEGACY_SPEND_SCORE_SQL = _legacy(
    """SELECT ring_id, pow(2, avg(a) - avg(b)) AS raw_spend_score FROM (
      SELECT ring_id, day, avg(mr) AS a, stddev_pop(mr) AS b FROM (
        SELECT ring_id, CAST(sale_time AS DATE) AS day, member_id,
          avg(CASE WHEN ticket_money + need_money = 0 THEN NULL
                   ELSE CAST(need_money AS DOUBLE) / CAST(ticket_money + need_money AS DOUBLE) END) AS mr
        FROM legacy_facts GROUP BY 1, 2, 3) GROUP BY 1, 2) GROUP BY 1""",
    "raw_spend_score",
    "spend_score",
)
LEGACY_COUPON_SCORE_SQL = _legacy(
    f"""SELECT ring_id, (avg(a) + avg(b)) / nullif(avg(g), 0) AS raw_coupon_score FROM (
      SELECT ring_id, CAST(acquire_time AS DATE) AS day,
        count(DISTINCT member_id) / nullif(stddev_pop({_sod('acquire_time')}), 0) AS a,
        count(DISTINCT member_id) / nullif(stddev_pop({_sod('sale_time')}), 0) AS b,
        CAST(abs(count(DISTINCT acquire_time) - count(DISTINCT member_id)) AS DOUBLE) AS g
      FROM legacy_facts WHERE acquire_time IS NOT NULL GROUP BY 1, 2) GROUP BY 1""",
    "raw_coupon_score",
    "coupon_score",
)

ORACLE_SQL.update(
    {
        "legacy_register_score": LEGACY_REGISTER_SCORE_SQL,
        "legacy_spend_score": LEGACY_SPEND_SCORE_SQL,
        "legacy_coupon_score": LEGACY_COUPON_SCORE_SQL,
    }
)
