"""Plain-SQL statements of the archive jobs (DuckDB dialect), for comparison in tests.

They reuse the check-by-check record parsing of
:mod:`trafficscope.plans.scoring_sql`, applied to distinct archived lines.
"""

from __future__ import annotations

from trafficscope.plans.scoring_sql import (
    HISTORY_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, record_columns_sql, with_ctes,
)
from trafficscope.schema import FEATURE_FIELDS

_FEATURE_NAMES = "[" + ", ".join(f"'{n}'" for n in FEATURE_FIELDS) + "]"

HISTORY_SCORED_CTES = r"""
feat AS (
  SELECT file_name, line_no, a[2] AS protocol_type, a[3] AS service,
         CASE WHEN len(a) = 42 THEN a[42] END AS label,
         list_transform(ft, lambda x: CAST(x AS DOUBLE)) AS f
  FROM rec WHERE error IS NULL
),
dist AS (
  SELECT feat.file_name, feat.line_no, cent.cluster,
         sqrt(list_sum(list_transform(list_zip(feat.f, cent.center), lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS d
  FROM feat CROSS JOIN cent
),
best AS (
  SELECT file_name, line_no, arg_min(cluster, [d, cluster]) AS cluster, min(d) AS distance
  FROM dist GROUP BY file_name, line_no
),
scored AS (
  SELECT feat.file_name, feat.line_no, feat.protocol_type, feat.service, feat.label, best.cluster,
         best.distance, thr.threshold,
         CASE WHEN thr.threshold IS NOT NULL AND best.distance > thr.threshold
              THEN 'anomalous' ELSE 'normal' END AS verdict
  FROM feat JOIN best USING (file_name, line_no)
  LEFT JOIN thr ON thr.cluster = best.cluster
)"""

_SCORED = with_ctes(HISTORY_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, HISTORY_SCORED_CTES)

READ_HISTORY_RECORDS_SQL = with_ctes(HISTORY_RECORDS_CTES) + f"""
SELECT file_name, line_no,
       {record_columns_sql()},
       error
FROM rec
"""

HISTORY_LABEL_MIX_BY_SERVICE_SQL = with_ctes(HISTORY_RECORDS_CTES) + r"""
SELECT a[2] AS protocol_type, a[3] AS service, CASE WHEN len(a) = 42 THEN a[42] END AS label, count(*) AS n
FROM rec WHERE error IS NULL GROUP BY ALL
"""

FEATURE_SUMMARY_SQL = with_ctes(HISTORY_RECORDS_CTES) + f"""
, cells AS (
  SELECT unnest(generate_series(0, 37)) AS position, unnest(v) AS x FROM rec WHERE error IS NULL
)
SELECT CAST(position AS INTEGER) AS position, {_FEATURE_NAMES}[position + 1] AS feature, count(x) AS n,
       min(x) AS min, max(x) AS max, avg(x) AS mean, stddev_pop(x) AS stddev
FROM cells GROUP BY position
"""

SCORE_HISTORY_RECORDS_SQL = _SCORED + r"""
SELECT file_name, line_no, protocol_type, service, label, cluster, distance, threshold, verdict FROM scored
"""

LABEL_CONFUSION_MATRIX_SQL = _SCORED + r"""
, grid AS (SELECT * FROM (VALUES ('attack', 'anomalous'), ('attack', 'normal'), ('normal', 'anomalous'),
                                 ('normal', 'normal')) g(actual, verdict)),
counts AS (
  SELECT CASE WHEN label = 'normal.' THEN 'normal' ELSE 'attack' END AS actual, verdict, count(*) AS n
  FROM scored WHERE label IS NOT NULL GROUP BY ALL
)
SELECT grid.actual, grid.verdict, coalesce(counts.n, 0) AS n
FROM grid LEFT JOIN counts USING (actual, verdict)
"""

DETECTION_RATE_BY_ATTACK_LABEL_SQL = _SCORED + r"""
SELECT label, count(*) AS n, count(*) FILTER (WHERE verdict = 'anomalous') AS n_anomalous,
       (count(*) FILTER (WHERE verdict = 'anomalous')) / count(*) AS detection_rate
FROM scored WHERE label IS NOT NULL GROUP BY label
"""

BUILD_CLUSTER_STATS_SQL = _SCORED + r"""
SELECT cluster, count(*) AS n, avg(distance) AS mean_distance, stddev_pop(distance) AS stddev_distance
FROM scored GROUP BY cluster
"""
