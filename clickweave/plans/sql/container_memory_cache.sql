-- instants: step_time
WITH rng AS (SELECT max(ts) AS e, max(ts) - INTERVAL 6 HOUR AS s FROM metric_samples),
steps AS (SELECT unnest(generate_series(
              make_timestamptz(CAST(ceil(epoch_us((SELECT s FROM rng)) / 60000000.0) * 60000000 AS BIGINT)),
              make_timestamptz(CAST(floor(epoch_us((SELECT e FROM rng)) / 60000000.0) * 60000000 AS BIGINT)),
              INTERVAL 60 SECOND)) AS t),
sel AS (SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)), lambda x: x.key || '="' || x.value || '"'), ',') || '}' AS series,
                labels['name'] AS name, labels['instance'] AS instance, ts, value
         FROM metric_samples
         WHERE metric = 'container_memory_cache' AND coalesce(labels['name'], '') <> ''
           AND ts >= (SELECT s FROM rng) AND ts <= (SELECT e FROM rng)),
at_step AS (SELECT sel.series, any_value(sel.name) AS name, any_value(sel.instance) AS instance, steps.t AS step_time,
                   arg_max(sel.value, (sel.ts, sel.value)) AS value
            FROM sel JOIN steps ON sel.ts BETWEEN steps.t - INTERVAL 300 SECOND AND steps.t
            GROUP BY sel.series, steps.t)
SELECT name, step_time, sum(value) AS bytes FROM at_step WHERE CAST(value AS VARCHAR) NOT IN ('nan', '-nan') GROUP BY name, step_time
