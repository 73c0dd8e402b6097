"""Plain-SQL statements of the alert reports, the evolving thresholds and the version audit (DuckDB dialect).

They reuse the check-by-check parsing and naive scoring of
:mod:`trafficscope.plans.scoring_sql`, over views named after the stored tables.
"""

from __future__ import annotations

from trafficscope.plans.history_sql import HISTORY_SCORED_CTES
from trafficscope.plans.scoring_sql import (
    HISTORY_RECORDS_CTES, MODEL_CTES, SCORED_CTES, THRESHOLD_CTES, TRAFFIC_RECORDS_CTES, with_ctes,
)
from trafficscope.schema import FEATURE_FIELDS

_SCORED = with_ctes(TRAFFIC_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, SCORED_CTES)
_ARCHIVE = with_ctes(HISTORY_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, HISTORY_SCORED_CTES)
_FEATURE_NAMES = "[" + ", ".join(f"'{n}'" for n in FEATURE_FIELDS) + "]"

ANOMALY_INCIDENTS_SQL = _SCORED + r"""
, marked AS (
  SELECT protocol_type || '.' || service AS channel, ts, distance,
         coalesce(ts - lag(ts) OVER w > INTERVAL 5 MINUTE, true) AS begins
  FROM scored WHERE verdict = 'anomalous'
  WINDOW w AS (PARTITION BY protocol_type || '.' || service ORDER BY ts, topic, "partition", "offset")
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY channel ORDER BY ts RANGE UNBOUNDED PRECEDING) AS i
  FROM marked
)
SELECT channel, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_anomalous, max(distance) AS max_distance
FROM numbered GROUP BY channel, i
"""

EXPLAIN_ANOMALIES_SQL = _SCORED + rf"""
, each AS (
  SELECT s.topic, s."partition", s."offset", s.distance, unnest(range(1, 39)) AS i, feat.f, cent.center
  FROM scored s JOIN feat USING (topic, "partition", "offset") JOIN cent ON cent.cluster = s.cluster
  WHERE s.verdict = 'anomalous'
),
ranked AS (
  SELECT *, f[i] AS value, center[i] AS center_value, (f[i] - center[i]) * (f[i] - center[i]) AS squared,
         row_number() OVER (PARTITION BY topic, "partition", "offset"
                            ORDER BY (f[i] - center[i]) * (f[i] - center[i]) DESC, i) AS rank
  FROM each
)
SELECT topic, "partition", "offset", CAST(rank AS INTEGER) AS rank, {_FEATURE_NAMES}[i] AS feature, value,
       center_value, squared / nullif(distance * distance, 0) AS share
FROM ranked WHERE rank <= 3
"""

SCORE_TRAFFIC_BY_WINDOW_SQL = _SCORED + r"""
, delayed AS (
  SELECT date_trunc('minute', a.arrived_at) AS window_start, s.verdict,
         epoch_us(a.arrived_at) - epoch_us(s.ts) AS delay
  FROM scored s LEFT JOIN traffic_arrivals a USING (topic, "partition", "offset")
)
SELECT window_start, count(*) FILTER (WHERE verdict = 'normal') AS n_normal,
       count(*) FILTER (WHERE verdict = 'anomalous') AS n_anomalous,
       avg(delay) / 1e6 AS mean_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM delayed GROUP BY window_start
"""

# Thresholds with multiplier 0: the mean distance of everything before the day.
SCORE_WITH_EVOLVING_THRESHOLDS_SQL = rf"""
WITH traffic AS (
  {_SCORED}
  SELECT topic, "partition", "offset", CAST(ts AS DATE) AS day, cluster, distance FROM scored
),
archive AS ({_ARCHIVE} SELECT cluster, distance FROM scored),
seen AS (
  SELECT NULL AS day, cluster, distance FROM archive UNION ALL SELECT day, cluster, distance FROM traffic
),
days AS (
  SELECT d.cluster, d.day, avg(seen.distance) AS threshold
  FROM (SELECT DISTINCT cluster, day FROM traffic) d
  LEFT JOIN seen ON seen.cluster = d.cluster AND (seen.day IS NULL OR seen.day < d.day)
  GROUP BY d.cluster, d.day
)
SELECT topic, "partition", "offset", day, cluster, distance, threshold,
       CASE WHEN distance > threshold THEN 'anomalous' ELSE 'normal' END AS verdict
FROM traffic JOIN days USING (cluster, day)
"""

MODEL_VERSION_AUDIT_SQL = r"""
WITH good AS (
  SELECT model_version, cluster,
         coalesce(len(center) = 38 AND list_bool_and(list_transform(center, lambda x: coalesce(isfinite(x), false)))
                  AND isfinite(weight) AND weight >= 0, false) AS ok
  FROM model_centers
),
grid AS (
  SELECT v.model_version, CAST(r.range AS INTEGER) AS cluster, bool_and(good.ok) AS ok
  FROM (SELECT DISTINCT model_version FROM model_centers) v CROSS JOIN range(100) r
  LEFT JOIN good ON good.model_version = v.model_version AND good.cluster = r.range
  GROUP BY ALL
),
audit AS (
  SELECT model_version, coalesce(bool_and(ok) AND count(*) = count(ok), false) AS complete,
         coalesce(list(cluster ORDER BY cluster) FILTER (WHERE ok IS NULL), []) AS missing_clusters,
         coalesce(list(cluster ORDER BY cluster) FILTER (WHERE NOT ok), []) AS bad_clusters
  FROM grid GROUP BY model_version
)
SELECT *, coalesce(model_version = (SELECT max(model_version) FROM audit WHERE complete), false) AS restart_point
FROM audit
"""
