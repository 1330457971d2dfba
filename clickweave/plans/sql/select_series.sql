-- instants: ts
WITH rng AS (SELECT max(ts) AS e, max(ts) - INTERVAL 6 HOUR AS s FROM metric_samples)
SELECT metric, labels, ts, value FROM metric_samples
WHERE metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['name'], '') <> ''
  AND ts >= (SELECT s FROM rng) AND ts <= (SELECT e FROM rng)
