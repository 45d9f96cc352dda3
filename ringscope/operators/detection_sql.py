"""DuckDB SQL stating what the linking, graph and ring-scoring queries
return, built on the preparation steps of :mod:`profiles_sql`.

Components use a recursive CTE (reachability, then the smallest id), which
is fine for checking but not how the library computes them.
"""

from __future__ import annotations

from ringscope.config import BEHAVIOUR_RULES, IDENTITY_RULES
from ringscope.operators.profiles_sql import FANOUTS, PREP, PROFILE_COLUMNS, STEPS

SCALED = ", ".join(f"{f}_scaled" for f, _ in FANOUTS)


def _gap(rule) -> str:
    a, b = f"a.{rule.column}", f"b.{rule.column}"
    if rule.is_time:
        test = f"abs(epoch_us({a}) - epoch_us({b})) < {int(rule.limit * 1_000_000)}"
    else:
        test = f"abs({a} - {b}) < {rule.limit}"
    return f"CASE WHEN {test} THEN {rule.points} ELSE 0 END"


DETECTION_STEPS: dict[str, str] = {
    "detector": f"""detector AS (
  SELECT {PROFILE_COLUMNS},
    {", ".join(f"CASE WHEN s.sd_{f} IS NULL OR s.sd_{f} = 0 THEN 0.0 ELSE p.{f} / s.sd_{f} END AS {f}_scaled" for f, _ in FANOUTS)}
  FROM (SELECT * FROM profiles WHERE member_id IS NOT NULL AND ecp_ind IS NOT NULL
        AND online_total_need_amt IS NOT NULL) p
  CROSS JOIN (SELECT {", ".join(f"stddev_samp(CAST({f} AS DOUBLE)) AS sd_{f}" for f, _ in FANOUTS)}
              FROM profiles WHERE member_id IS NOT NULL AND ecp_ind IS NOT NULL
              AND online_total_need_amt IS NOT NULL) s
)""",
    "gated": """gated AS (
  """
    + "\n  UNION ".join(
        f"SELECT DISTINCT '{r.key}' AS key_name, {r.points} AS points, CAST({r.key} AS VARCHAR) AS value, member_id "
        f"FROM detector WHERE {r.key} IS NOT NULL AND {r.gate} > {r.threshold} AND register_time IS NOT NULL "
        f"AND online_first_sale_time IS NOT NULL AND online_last_sale_time IS NOT NULL"
        for r in IDENTITY_RULES
    )
    + """
)""",
    "pairs": """pairs AS (
  SELECT DISTINCT a.member_id AS src, b.member_id AS dst, a.key_name, a.points
  FROM gated a JOIN gated b ON a.key_name = b.key_name AND a.value = b.value AND a.member_id < b.member_id
)""",
    "identity_pairs": """identity_pairs AS (
  SELECT src, dst, sum(points) AS identity_points FROM pairs GROUP BY src, dst HAVING sum(points) >= 15
)""",
    "facts": f"""facts AS (
  SELECT DISTINCT member_id, {", ".join(r.column for r in BEHAVIOUR_RULES)} FROM detector
)""",
    "behaviour": f"""behaviour AS (
  SELECT i.src, i.dst, i.identity_points, {" + ".join(_gap(r) for r in BEHAVIOUR_RULES)} AS bonus_points
  FROM identity_pairs i JOIN facts a ON a.member_id = i.src JOIN facts b ON b.member_id = i.dst
)""",
    "edges": """edges AS (
  SELECT src, dst, identity_points, bonus_points FROM behaviour
  WHERE identity_points + bonus_points > 70 AND bonus_points > 10
)""",
    "components": """undirected AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(node, comp) AS (
  SELECT a, a FROM undirected
  UNION
  SELECT u.b, r.comp FROM reach r JOIN undirected u ON u.a = r.node
),
components AS (SELECT node AS member_id, min(comp) AS component FROM reach GROUP BY node)""",
    "degrees": """degrees AS (
  SELECT member_id, count(*) AS degree FROM (SELECT src AS member_id FROM edges UNION ALL SELECT dst FROM edges)
  GROUP BY member_id
)""",
    "rings": """kept AS (
  SELECT c.component AS ring_id, c.member_id FROM components c JOIN degrees d ON d.member_id = c.member_id
  WHERE d.degree > 5
),
rings AS (
  SELECT k.ring_id, s.ring_size, k.member_id FROM kept k
  JOIN (SELECT ring_id, count(*) AS ring_size FROM kept GROUP BY ring_id HAVING count(*) > 8) s ON s.ring_id = k.ring_id
)""",
    "ring_facts": """ring_facts AS (
  SELECT DISTINCT r.ring_id, r.ring_size, r.member_id, d.register_time, d.device_id, d.ip, d.recept_name,
    d.recept_phone, d.recept_address_detail, o.order_no, timezone('UTC', o.sale_time) AS sale_time,
    o.order_valid_ind, o.need_money, o.discount_money_sum
  FROM rings r JOIN detector d ON d.member_id = r.member_id
  JOIN profile_orders o ON o.member_id = d.member_id
    AND d.recept_phone = CASE WHEN trim(o.recept_phone) <> '' THEN o.recept_phone END
    AND d.recept_name = CASE WHEN trim(o.recept_name) <> '' THEN o.recept_name END
    AND d.recept_address_detail = CASE WHEN trim(o.recept_address_detail) <> '' THEN o.recept_address_detail END
)""",
    "peaks": """hours AS (
  SELECT 'register' AS kind, ring_id, CAST(register_time AS DATE) AS date, hour(register_time) AS hour,
    count(DISTINCT member_id) AS members, count(DISTINCT order_no) AS orders
  FROM ring_facts WHERE register_time IS NOT NULL GROUP BY 1, 2, 3, 4
  UNION ALL
  SELECT 'sale', ring_id, CAST(sale_time AS DATE), hour(sale_time), count(DISTINCT member_id), count(DISTINCT order_no)
  FROM ring_facts WHERE sale_time IS NOT NULL AND order_valid_ind = '1' GROUP BY 1, 2, 3, 4
),
peaks AS (
  SELECT kind, ring_id, date, CAST(hour AS INTEGER) AS hour, members, orders FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, ring_id, date ORDER BY members DESC, hour) AS rn
    FROM hours WHERE members > 2) WHERE rn = 1
)""",
    "register_score": """reg_rows AS (
  SELECT f.*, hour(f.register_time) * 3600 + minute(f.register_time) * 60 + second(f.register_time) AS sod
  FROM ring_facts f JOIN peaks p ON p.kind = 'register' AND p.ring_id = f.ring_id
    AND p.date = CAST(f.register_time AS DATE) AND p.hour = hour(f.register_time)
),
register_score AS (
  SELECT r.ring_id, r.m / (r.ring_size * CASE WHEN s.s = 0 THEN 0.001 ELSE s.s END) AS register_score
  FROM (SELECT ring_id, ring_size, CAST(count(DISTINCT member_id) AS DOUBLE) AS m FROM reg_rows GROUP BY 1, 2) r
  JOIN (SELECT ring_id, round(avg(sd), 6) AS s FROM (
          SELECT ring_id, CAST(register_time AS DATE), hour(register_time), stddev_pop(sod) AS sd
          FROM reg_rows GROUP BY 1, 2, 3) GROUP BY 1) s ON s.ring_id = r.ring_id
)""",
    "device_score": """device_score AS (
  SELECT ring_id, CAST(count(DISTINCT member_id) AS DOUBLE) ^ 2 / (CAST(ring_size AS DOUBLE) ^ 2 * count(DISTINCT device_id))
    AS device_score, count(DISTINCT member_id) AS members, count(DISTINCT device_id) AS devices
  FROM ring_facts WHERE device_id IS NOT NULL GROUP BY ring_id, ring_size
)""",
    "purchase_score": """sale_rows AS (
  SELECT f.*, hour(f.sale_time) * 3600 + minute(f.sale_time) * 60 + second(f.sale_time) AS sod
  FROM ring_facts f JOIN peaks p ON p.kind = 'sale' AND p.ring_id = f.ring_id
    AND p.date = CAST(f.sale_time AS DATE) AND p.hour = hour(f.sale_time)
),
sale_spread AS (
  SELECT ring_id, round(avg(sd_t), 6) AS st, round(avg(sd_n), 6) AS sn, round(avg(sd_d), 6) AS sdd FROM (
    SELECT ring_id, CAST(sale_time AS DATE), hour(sale_time), stddev_pop(sod) AS sd_t,
      stddev_pop(CAST(need_money AS DOUBLE)) AS sd_n, stddev_pop(CAST(discount_money_sum AS DOUBLE)) AS sd_d
    FROM sale_rows GROUP BY 1, 2, 3) GROUP BY 1
),
purchase_score AS (
  SELECT r.ring_id,
    r.m / (r.ring_size * CASE WHEN floor(s.st) = 0 THEN 0.001 ELSE s.st END) AS sale_time_score,
    r.m / (r.ring_size * CASE WHEN floor(s.sn) = 0 THEN 0.001 ELSE s.sn END) AS need_money_score,
    r.m / (r.ring_size * CASE WHEN floor(s.sdd) = 0 THEN 0.001 ELSE s.sdd END) AS discount_money_score
  FROM (SELECT ring_id, ring_size, CAST(count(DISTINCT member_id) AS DOUBLE) AS m FROM sale_rows GROUP BY 1, 2) r
  JOIN sale_spread s ON s.ring_id = r.ring_id
)""",
    "ring_score": """parts AS (
  SELECT r.ring_id, r.register_score AS p1, d.device_score AS p2, p.sale_time_score AS p3,
    p.need_money_score AS p4, p.discount_money_score AS p5
  FROM register_score r JOIN device_score d ON d.ring_id = r.ring_id JOIN purchase_score p ON p.ring_id = r.ring_id
),
scaled AS (
  SELECT ring_id, """
    + ", ".join(
        f"CASE WHEN round(max(p{i}) OVER () - min(p{i}) OVER (), 6) = 0 THEN 0.5 "
        f"ELSE (p{i} - min(p{i}) OVER ()) / (max(p{i}) OVER () - min(p{i}) OVER ()) END AS s{i}"
        for i in range(1, 6)
    )
    + """
  FROM parts
),
ring_score AS (
  SELECT ring_id, s1 AS registertime_score, s2 AS deviceid_score, s3 AS saletime_score, s4 AS needmoney_score,
    s5 AS discountmoney_score,
    CASE WHEN round(max(raw) OVER () - min(raw) OVER (), 6) = 0 THEN 0.5
         ELSE (raw - min(raw) OVER ()) / (max(raw) OVER () - min(raw) OVER ()) END AS score
  FROM (SELECT *, 0.2 * (s1 + s2 + s3 + s4 + s5) AS raw FROM scaled)
)""",
    "member_scores": """member_scores AS (
  SELECT g.ring_id AS circle_id, g.ring_size AS circle_size, s.score, g.member_id AS circle_memberid,
    g.register_time, g.device_id, g.ip, g.recept_name, g.order_num, s.registertime_score, s.deviceid_score,
    s.saletime_score, s.needmoney_score, s.discountmoney_score
  FROM (SELECT ring_id, ring_size, member_id, register_time, device_id, ip, recept_name,
          count(DISTINCT order_no) AS order_num
        FROM ring_facts GROUP BY ALL) g
  LEFT JOIN ring_score s ON s.ring_id = g.ring_id
)""",
}

ALL_STEPS = {**STEPS, **DETECTION_STEPS}
BASE_CHAIN = PREP + ("fanout", "coupons_by_member", "profiles", "profile_orders", "detector")


def with_chain(*steps: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ALL_STEPS[s] for s in BASE_CHAIN + steps) + "\n"


LINK = ("gated", "pairs", "identity_pairs", "facts", "behaviour", "edges")
GRAPH = LINK + ("components", "degrees", "rings")
SCORING = GRAPH + ("ring_facts", "peaks", "register_score", "device_score", "purchase_score", "ring_score", "member_scores")

SCALE_FANOUT_SQL = with_chain() + f"SELECT {PROFILE_COLUMNS}, {SCALED} FROM detector"
SHARED_KEY_PAIRS_SQL = with_chain("gated", "pairs") + "SELECT src, dst, key_name, points / 100.0 AS weight FROM pairs"
IDENTITY_SCORE_SQL = with_chain("gated", "pairs", "identity_pairs") + (
    "SELECT src, dst, identity_points / 100.0 AS identity FROM identity_pairs"
)
BEHAVIOUR_SCORE_SQL = with_chain(*LINK[:-1]) + (
    "SELECT src, dst, identity_points / 100.0 AS identity, bonus_points / 100.0 AS bonus FROM behaviour"
)
STRONG_EDGES_SQL = with_chain(*LINK) + (
    "SELECT src, dst, identity_points / 100.0 AS identity, bonus_points / 100.0 AS bonus, "
    "(identity_points + bonus_points) / 100.0 AS total FROM edges"
)
CONNECTED_COMPONENTS_SQL = with_chain(*LINK, "components") + "SELECT member_id, component FROM components"
VERTEX_DEGREES_SQL = with_chain(*LINK, "degrees") + "SELECT member_id, degree FROM degrees"
FIND_RINGS_SQL = with_chain(*GRAPH) + "SELECT ring_id, ring_size, member_id FROM rings"
RING_ORDERS_SQL = with_chain(*GRAPH, "ring_facts") + "SELECT * FROM ring_facts"
PEAK_HOURS_SQL = with_chain(*GRAPH, "ring_facts", "peaks") + "SELECT * FROM peaks"
REGISTER_BURST_SCORE_SQL = with_chain(*GRAPH, "ring_facts", "peaks", "register_score") + "SELECT * FROM register_score"
DEVICE_SCORE_SQL = with_chain(*GRAPH, "ring_facts", "device_score") + "SELECT * FROM device_score"
PURCHASE_BURST_SCORES_SQL = with_chain(*GRAPH, "ring_facts", "peaks", "purchase_score") + "SELECT * FROM purchase_score"
RING_SCORE_SQL = with_chain(*SCORING[:-1]) + "SELECT * FROM ring_score"
RING_MEMBER_SCORES_SQL = with_chain(*SCORING) + "SELECT * FROM member_scores"
DETECT_RINGS_SQL = with_chain(*SCORING) + (
    "SELECT *, 2018 AS year, 4 AS month, 16 AS day, 'daily' AS category FROM member_scores"
)

ORACLE_SQL: dict[str, str] = {
    "scale_fanout": SCALE_FANOUT_SQL,
    "shared_key_pairs": SHARED_KEY_PAIRS_SQL,
    "identity_score": IDENTITY_SCORE_SQL,
    "behaviour_score": BEHAVIOUR_SCORE_SQL,
    "strong_edges": STRONG_EDGES_SQL,
    "connected_components": CONNECTED_COMPONENTS_SQL,
    "vertex_degrees": VERTEX_DEGREES_SQL,
    "find_rings": FIND_RINGS_SQL,
    "ring_orders": RING_ORDERS_SQL,
    "peak_hours": PEAK_HOURS_SQL,
    "register_burst_score": REGISTER_BURST_SCORE_SQL,
    "device_score": DEVICE_SCORE_SQL,
    "purchase_burst_scores": PURCHASE_BURST_SCORES_SQL,
    "ring_score": RING_SCORE_SQL,
    "ring_member_scores": RING_MEMBER_SCORES_SQL,
    "detect_rings": DETECT_RINGS_SQL,
}
