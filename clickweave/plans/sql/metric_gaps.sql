-- instants: first_ts, last_ts
WITH k AS (SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda x: x.key || '="' || x.value || '"'), ',') || '}' AS series, ts, value FROM metric_samples),
p AS (SELECT series, ts, count(*) AS rows, count(*) FILTER (WHERE CAST(value AS VARCHAR) IN ('nan', '-nan')) AS nan_rows FROM k GROUP BY series, ts),
g AS (SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY series ORDER BY ts))) / 1e6 AS gap FROM p)
SELECT series, count(*) AS samples, CAST(sum(rows) - count(*) AS BIGINT) AS duplicates, CAST(sum(nan_rows) AS BIGINT) AS stale,
       min(ts) AS first_ts, max(ts) AS last_ts, coalesce(max(gap), 0.0) AS longest_gap_seconds
FROM g GROUP BY series
