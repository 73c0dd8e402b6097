"""Plain-SQL statements of several traffic, feed and model reports (DuckDB dialect).

They reuse the check-by-check parsing and naive scoring of
:mod:`trafficscope.plans.scoring_sql`, over views named after the stored tables.
"""

from __future__ import annotations

from trafficscope.plans.scoring_sql import (
    DECIMAL_RE, MODEL_CTES, SCORED_CTES, THRESHOLD_CTES, TRAFFIC_RECORDS_CTES, with_ctes,
)

_SCORED = with_ctes(TRAFFIC_RECORDS_CTES, MODEL_CTES, THRESHOLD_CTES, SCORED_CTES)

ANOMALY_COUNTS_BY_CHANNEL_SQL = _SCORED + r"""
SELECT protocol_type, service,
       count(*) FILTER (WHERE verdict = 'normal') AS n_normal,
       count(*) FILTER (WHERE verdict = 'anomalous') AS n_anomalous,
       (count(*) FILTER (WHERE verdict = 'anomalous')) / count(*) AS anomaly_share
FROM scored GROUP BY protocol_type, service
"""

ANOMALY_RATE_PER_PRODUCER_SQL = _SCORED + r"""
SELECT decode(key) AS producer, count(*) AS n_scored,
       count(*) FILTER (WHERE verdict = 'anomalous') AS n_anomalous,
       (count(*) FILTER (WHERE verdict = 'anomalous')) / count(*) AS anomaly_share
FROM scored GROUP BY 1
"""

ANOMALIES_PER_CLUSTER_SQL = _SCORED + r"""
SELECT cluster, count(*) AS n, count(*) FILTER (WHERE verdict = 'anomalous') AS n_anomalous,
       max(distance) AS max_distance, max(threshold) AS threshold
FROM scored GROUP BY cluster
"""

DISTANCE_STATS_PER_CLUSTER_SQL = _SCORED + r"""
SELECT cluster, count(*) AS n, avg(distance) AS mean_distance, stddev_pop(distance) AS stddev_distance
FROM scored GROUP BY cluster
"""

CLUSTER_OCCUPANCY_SQL = _SCORED + r"""
, counts AS (SELECT cluster, count(*) AS n FROM scored GROUP BY cluster)
SELECT CAST(r.range AS INTEGER) AS cluster, coalesce(c.n, 0) AS n,
       coalesce(c.n, 0) / (SELECT count(*) FROM scored) AS share
FROM range(100) r LEFT JOIN counts c ON c.cluster = r.range
"""

TOP_ANOMALOUS_SERVICES_SQL = _SCORED + r"""
, counts AS (SELECT service, count(*) AS n_anomalous FROM scored WHERE verdict = 'anomalous' GROUP BY service)
SELECT CAST(row_number() OVER (ORDER BY n_anomalous DESC, service ASC) AS INTEGER) AS rank, service, n_anomalous
FROM counts ORDER BY n_anomalous DESC, service ASC LIMIT 10
"""

ROUTE_CHANNEL_MESSAGES_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", protocol_type || '.' || service AS channel,
       protocol_type || ',' || service || ',' || verdict AS message
FROM scored
"""

REJECTED_LINES_BY_REASON_SQL = with_ctes(TRAFFIC_RECORDS_CTES) + r"""
SELECT topic, error, count(*) AS n FROM rec GROUP BY topic, error
"""

DUPLICATE_MESSAGE_REPORT_SQL = r"""
SELECT topic, "partition", count(*) AS delivered, count(DISTINCT "offset") AS distinct_messages,
       count(*) - count(DISTINCT "offset") AS redelivered
FROM traffic_feed GROUP BY topic, "partition"
"""

LATEST_COMPLETE_MODEL_SQL = with_ctes(MODEL_CTES) + r"""
SELECT model_version, cluster, center, weight FROM model_centers, ver WHERE model_version = ver.v
"""

READ_TRAINING_FILES_SQL = r"""
WITH lines AS (SELECT DISTINCT file_name, line_no, arrived_at FROM training_lines),
files AS (SELECT file_name, min(arrived_at) AS arrived_at, count(DISTINCT line_no) AS n_lines
          FROM lines GROUP BY file_name)
SELECT file_name, row_number() OVER (ORDER BY arrived_at, file_name) AS batch_no, arrived_at, n_lines
FROM files
"""

DUPLICATE_HISTORY_RECORDS_SQL = r"""
WITH lines AS (SELECT file_name, line_no, any_value(line) AS line FROM history_lines GROUP BY file_name, line_no)
SELECT regexp_replace(line, '\s+$', '') AS line, count(*) AS n_lines
FROM lines GROUP BY 1 HAVING count(*) >= 2
"""

_STATS_LINES = rf"""
WITH sl AS (
  SELECT stats_version, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM (SELECT DISTINCT stats_version, line_no, line FROM cluster_stats)
),
sp AS (
  SELECT stats_version, line_no,
         list_transform(string_split(t, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
  FROM sl WHERE t <> ''
),
sv AS (
  SELECT stats_version, line_no, p,
    coalesce(len(p) = 3 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '{DECIMAL_RE}')
      AND coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false)))
      AND TRY_CAST(p[1] AS DOUBLE) = floor(TRY_CAST(p[1] AS DOUBLE))
      AND TRY_CAST(p[1] AS DOUBLE) BETWEEN 0 AND 99, false) AS ok
  FROM sp
),
parsed AS (
  SELECT stats_version, CAST(line_no AS INTEGER) AS line_no,
         CASE WHEN ok THEN CAST(CAST(p[1] AS DOUBLE) AS INTEGER) END AS cluster,
         CASE WHEN ok THEN CAST(p[2] AS DOUBLE) END AS mean_distance,
         CASE WHEN ok THEN CAST(p[3] AS DOUBLE) END AS stddev_distance,
         CASE WHEN ok THEN NULL ELSE 'invalid' END AS error
  FROM sv
),
accepted AS (
  SELECT stats_version FROM parsed GROUP BY stats_version
  HAVING count(*) FILTER (WHERE error IS NOT NULL) = 0
     AND count(cluster) = count(DISTINCT cluster)
)"""

PARSE_CLUSTER_STATS_SQL = _STATS_LINES + r"""
SELECT stats_version, line_no, cluster, mean_distance, stddev_distance, error FROM parsed
"""

LOAD_THRESHOLDS_SQL = _STATS_LINES + r"""
SELECT stats_version, cluster, mean_distance, stddev_distance, mean_distance + 0.0 * stddev_distance AS threshold
FROM parsed WHERE stats_version IN (SELECT stats_version FROM accepted)
"""

COMPUTE_THRESHOLDS_SQL = _STATS_LINES + r"""
SELECT cluster, mean_distance + 0.0 * stddev_distance AS threshold
FROM parsed WHERE stats_version = 3 AND 3 IN (SELECT stats_version FROM accepted)
"""

EXTRACT_FEATURE_VECTORS_SQL = with_ctes(TRAFFIC_RECORDS_CTES) + r"""
SELECT topic, "partition", "offset", a[2] AS protocol_type, a[3] AS service,
       list_transform(ft, lambda x: CAST(x AS DOUBLE)) AS features
FROM rec WHERE error IS NULL
"""

ASSIGN_NEAREST_CLUSTER_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", cluster FROM scored
"""

DISTANCE_TO_CENTROID_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", cluster, distance FROM scored
"""

ATTACH_THRESHOLDS_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", cluster, distance, threshold FROM scored
"""

CLASSIFY_VERDICTS_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", distance, threshold, verdict FROM scored
"""

FILTER_SUBSCRIPTION_SQL = _SCORED + r"""
SELECT topic, "partition", "offset", protocol_type, service, verdict, protocol_type || '.' || service AS channel
FROM scored WHERE protocol_type = 'udp'
"""

TOP_OUTLIER_CONNECTIONS_SQL = _SCORED + r"""
SELECT topic, "partition", "offset",
       CAST(row_number() OVER (ORDER BY distance DESC, topic, "partition", "offset") AS INTEGER) AS rank,
       protocol_type || '.' || service AS channel, cluster, distance, verdict
FROM scored ORDER BY distance DESC, topic, "partition", "offset" LIMIT 100
"""

STATS_COVERAGE_REPORT_SQL = _SCORED + r"""
, counts AS (SELECT cluster, count(*) AS n FROM scored GROUP BY cluster)
SELECT CAST(r.range AS INTEGER) AS cluster, thr.cluster IS NOT NULL AS has_threshold, coalesce(c.n, 0) AS n
FROM range(100) r LEFT JOIN thr ON thr.cluster = r.range LEFT JOIN counts c ON c.cluster = r.range
"""

CENTROID_SEPARATION_SQL = r"""
WITH m AS (SELECT cluster, center FROM model_centers WHERE model_version = 3)
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b,
       sqrt(list_sum(list_transform(list_zip(a.center, b.center), lambda z: (z[1] - z[2]) * (z[1] - z[2]))))
         AS distance
FROM m a JOIN m b ON a.cluster < b.cluster
"""

CLEAN_SUBSCRIPTIONS_SQL = r"""
WITH active AS (
  SELECT subscription_id, subscriber,
         nullif(lower(regexp_replace(protocol_type, '^\s+|\s+$', '', 'g')), '') AS protocol_type,
         nullif(lower(regexp_replace(service, '^\s+|\s+$', '', 'g')), '') AS service, created_at
  FROM subscriptions WHERE cancelled_at IS NULL
)
SELECT min(subscription_id) AS subscription_id, subscriber, protocol_type, service, min(created_at) AS created_at
FROM active GROUP BY subscriber, protocol_type, service
"""
