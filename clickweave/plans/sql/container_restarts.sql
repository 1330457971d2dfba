-- instants: last_start
WITH k AS (SELECT coalesce(labels['instance'], '') AS instance, labels['name'] AS name, metric, ts, max(value) AS v
           FROM metric_samples WHERE coalesce(labels['name'], '') <> '' AND CAST(value AS VARCHAR) NOT IN ('nan', '-nan')
             AND metric IN ('container_start_time_seconds', 'container_cpu_usage_seconds_total')
           GROUP BY ALL),
l AS (SELECT *, lag(v) OVER (PARTITION BY instance, name, metric ORDER BY ts) AS pv FROM k),
s AS (SELECT instance, name, CAST(count(*) FILTER (WHERE v > pv) AS BIGINT) AS restarts, arg_max(v, ts) AS last_v
      FROM l WHERE metric = 'container_start_time_seconds' GROUP BY instance, name),
c AS (SELECT instance, name, CAST(count(*) FILTER (WHERE v < pv) AS BIGINT) AS cpu_resets
      FROM l WHERE metric = 'container_cpu_usage_seconds_total' GROUP BY instance, name)
SELECT s.instance, s.name, s.restarts, coalesce(c.cpu_resets, 0) AS cpu_resets,
       make_timestamptz(CAST(s.last_v * 1000000 AS BIGINT)) AS last_start
FROM s LEFT JOIN c USING (instance, name)
