-- instants: step_time
WITH rng AS (SELECT max(ts) AS e, max(ts) - INTERVAL 6 HOUR AS s FROM metric_samples),
steps AS (SELECT unnest(generate_series(
              make_timestamptz(CAST(ceil(epoch_us((SELECT s FROM rng)) / 60000000.0) * 60000000 AS BIGINT)),
              make_timestamptz(CAST(floor(epoch_us((SELECT e FROM rng)) / 60000000.0) * 60000000 AS BIGINT)),
              INTERVAL 60 SECOND)) AS t),
sel AS (SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda x: x.key || '="' || x.value || '"'), ',') || '}' AS series,
                labels['name'] AS name, labels['instance'] AS instance, ts, value
         FROM metric_samples
         WHERE metric = 'container_cpu_usage_seconds_total' AND coalesce(labels['name'], '') <> ''
           AND ts >= (SELECT s FROM rng) AND ts <= (SELECT e FROM rng)),
clean AS (SELECT series, any_value(name) AS name, any_value(instance) AS instance, ts, max(value) AS v
          FROM sel WHERE CAST(value AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY series, ts),
linked AS (SELECT *, lag(ts) OVER (PARTITION BY series ORDER BY ts) AS pts,
                  lag(v) OVER (PARTITION BY series ORDER BY ts) AS pv FROM clean),
agg AS (SELECT l.series, any_value(l.name) AS name, any_value(l.instance) AS instance, st.t,
               count(*) AS n, min(l.ts) AS fts, max(l.ts) AS lts, arg_min(l.v, l.ts) AS fv, arg_max(l.v, l.ts) AS lv,
               sum(CASE WHEN l.pts IS NOT NULL AND l.pts >= st.t - INTERVAL 300 SECOND AND l.v < l.pv THEN l.pv ELSE 0 END) AS resets
        FROM linked l JOIN steps st ON l.ts BETWEEN st.t - INTERVAL 300 SECOND AND st.t
        GROUP BY l.series, st.t HAVING count(*) >= 2),
c1 AS (SELECT *, lv - fv + resets AS inc, (epoch_us(lts) - epoch_us(fts)) / 1e6 AS span,
              (epoch_us(fts) - (epoch_us(t) - 300000000)) / 1e6 AS head0, (epoch_us(t) - epoch_us(lts)) / 1e6 AS tail0 FROM agg),
c2 AS (SELECT *, span / (n - 1) AS gap,
              CASE WHEN inc > 0 AND fv >= 0 THEN least(head0, span * fv / inc) ELSE head0 END AS head1 FROM c1),
rates AS (SELECT series, name, instance, t AS step_time,
                 inc * (span + CASE WHEN head1 >= 1.1 * gap THEN gap / 2 ELSE head1 END
                             + CASE WHEN tail0 >= 1.1 * gap THEN gap / 2 ELSE tail0 END) / span / 300.0 AS rate
          FROM c2)
SELECT name, step_time, sum(rate) * 100 AS cpu_percent FROM rates GROUP BY name, step_time
