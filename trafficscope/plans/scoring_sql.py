"""Plain-SQL statements of the traffic parsing and scoring rules.

They restate, check by check and in DuckDB's dialect, what the Spark plans in
:mod:`trafficscope.plans.scoring` compute, over views named after the stored
tables.  The tests run both and compare; the SQL is deliberately the naive
form (a cross join of records and centres), which is fine for test sizes.
"""

from __future__ import annotations

# A strict decimal: optional sign, digits, optional fraction, optional exponent.
DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# 1-based positions, within the 38 features, of the 23 whole-number fields.
WHOLE_FEATURE_POSITIONS = list(range(1, 22)) + [29, 30]

_WHOLE_LIST = ", ".join(f"v[{p}]" for p in WHOLE_FEATURE_POSITIONS)

# Distinct messages, decoded and split; error by the first failing check.
_MESSAGES = r"""
msg AS (
  SELECT topic, "partition", "offset", any_value(key) AS key, any_value(value) AS value,
         any_value("timestamp") AS ts
  FROM traffic_feed WHERE value IS NOT NULL
  GROUP BY topic, "partition", "offset"
),
dec AS (
  SELECT *, TRY(decode(value)) AS txt FROM msg
),"""

# Distinct archived lines (a line loaded twice counts once), as text.
_HISTORY_LINES = r"""
dec AS (
  SELECT file_name, line_no, any_value(line) AS txt FROM history_lines GROUP BY file_name, line_no
),"""

_RECORD_CHECKS = rf"""
st AS (
  SELECT *, regexp_replace(txt, '[ \t\r\n]+$', '') AS s FROM dec
),
sp AS (
  SELECT *, string_split(s, ',') AS a FROM st
),
fx AS (
  SELECT *, list_concat(a[1:1], a[5:41]) AS ft FROM sp
),
vx AS (
  SELECT *, list_transform(ft, lambda x: TRY_CAST(x AS DOUBLE)) AS v FROM fx
),
rec AS (
  SELECT *,
    CASE
      WHEN txt IS NULL THEN 'encoding'
      WHEN s = '' THEN 'empty'
      WHEN len(a) NOT IN (41, 42) THEN 'field_count'
      WHEN a[2] = '' OR a[3] = '' THEN 'empty_tag'
      WHEN len(a) = 42 AND a[42] = '' THEN 'empty_label'
      WHEN NOT list_bool_and(list_transform(ft, lambda x: regexp_full_match(x, '{DECIMAL_RE}')
                 AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) THEN 'not_a_number'
      WHEN NOT list_bool_and(list_transform([{_WHOLE_LIST}], lambda x: x = floor(x)
                 AND abs(x) < 9.2e18)) THEN 'not_whole'
      ELSE NULL
    END AS error
  FROM vx
)"""

TRAFFIC_RECORDS_CTES = _MESSAGES + _RECORD_CHECKS
HISTORY_RECORDS_CTES = _HISTORY_LINES + _RECORD_CHECKS

# The newest complete model version and its centres.
MODEL_CTES = r"""
mv AS (
  SELECT model_version FROM model_centers
  GROUP BY model_version
  HAVING count(*) = 100 AND count(DISTINCT cluster) = 100
     AND bool_and(cluster BETWEEN 0 AND 99 AND len(center) = 38 AND weight >= 0
                  AND isfinite(weight)
                  AND list_bool_and(list_transform(center, lambda x: isfinite(x))))
),
ver AS (SELECT max(model_version) AS v FROM mv),
cent AS (
  SELECT cluster, center FROM model_centers, ver WHERE model_version = ver.v
)"""

# Statistics of the chosen version, rejected whole on a bad line or repeated id.
THRESHOLD_CTES = rf"""
sl AS (
  SELECT stats_version, line_no, trim(regexp_replace(line, '^\s+|\s+$', '', 'g')) AS t
  FROM cluster_stats, ver WHERE stats_version = ver.v
),
sp2 AS (
  SELECT stats_version, line_no, list_transform(string_split(t, ','),
         lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
  FROM sl WHERE t <> ''
),
sv AS (
  SELECT stats_version, line_no,
    len(p) = 3 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '{DECIMAL_RE}')
      AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
      AND TRY_CAST(p[1] AS DOUBLE) = floor(TRY_CAST(p[1] AS DOUBLE))
      AND TRY_CAST(p[1] AS DOUBLE) BETWEEN 0 AND 99 AS ok,
    p
  FROM sp2
),
good AS (
  SELECT CAST(CAST(p[1] AS DOUBLE) AS INTEGER) AS cluster, CAST(p[2] AS DOUBLE) AS mean_distance,
         CAST(p[3] AS DOUBLE) AS stddev_distance
  FROM sv WHERE ok
),
accepted AS (
  SELECT (SELECT bool_and(ok) FROM sv) AND
         (SELECT count(*) = count(DISTINCT cluster) FROM good) AS accepted
),
thr AS (
  SELECT cluster, mean_distance + {{multiplier}} * stddev_distance AS threshold
  FROM good, accepted WHERE accepted.accepted
)"""

SCORED_CTES = r"""
feat AS (
  SELECT topic, "partition", "offset", key, ts, a[2] AS protocol_type, a[3] AS service,
         list_transform(ft, lambda x: CAST(x AS DOUBLE)) AS f
  FROM rec WHERE error IS NULL
),
dist AS (
  SELECT feat.topic, feat."partition", feat."offset", cent.cluster,
         sqrt(list_sum(list_transform(list_zip(feat.f, cent.center), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS d
  FROM feat CROSS JOIN cent
),
best AS (
  SELECT topic, "partition", "offset", arg_min(cluster, [d, cluster]) AS cluster, min(d) AS distance
  FROM dist GROUP BY topic, "partition", "offset"
),
scored AS (
  SELECT feat.topic, feat."partition", feat."offset", feat.key, feat.ts, feat.protocol_type,
         feat.service, best.cluster, best.distance, thr.threshold,
         CASE WHEN thr.threshold IS NOT NULL AND best.distance > thr.threshold
              THEN 'anomalous' ELSE 'normal' END AS verdict
  FROM feat JOIN best USING (topic, "partition", "offset")
  LEFT JOIN thr ON thr.cluster = best.cluster
)"""


def with_ctes(*parts: str, multiplier: float = 0.0) -> str:
    body = ",\n".join(p.strip() for p in parts)
    return "WITH " + body.replace("{multiplier}", repr(float(multiplier)))


def record_columns_sql() -> str:
    from trafficscope.schema import FEATURE_FIELDS, RATE_FIELDS, RECORD_FIELDS, TEXT_FIELDS

    cols = []
    for i, name in enumerate(RECORD_FIELDS):
        if name in TEXT_FIELDS:
            expr = f"a[{i + 1}]"
        elif name in RATE_FIELDS:
            expr = f"v[{FEATURE_FIELDS.index(name) + 1}]"
        else:
            expr = f"CAST(v[{FEATURE_FIELDS.index(name) + 1}] AS BIGINT)"
        cols.append(f"CASE WHEN error IS NULL THEN {expr} END AS {name}")
    cols.append("CASE WHEN error IS NULL AND len(a) = 42 THEN a[42] END AS label")
    return ",\n       ".join(cols)


PARSE_TRAFFIC_LINES_SQL = with_ctes(TRAFFIC_RECORDS_CTES) + f"""
SELECT topic, "partition", "offset",
       {record_columns_sql()},
       error
FROM rec
"""

SCORE_TRAFFIC_BATCH_SQL = with_ctes(
    TRAFFIC_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, SCORED_CTES) + r"""
SELECT topic, "partition", "offset", protocol_type, service, cluster, distance, threshold, verdict,
       protocol_type || '.' || service AS channel,
       protocol_type || ',' || service || ',' || verdict AS message
FROM scored
"""
