WITH rng AS (SELECT max(ts) AS e FROM metric_samples),
latest AS (
    SELECT labels, arg_max(value, (ts, value)) AS start
    FROM metric_samples
    WHERE metric = 'container_start_time_seconds' AND coalesce(labels['name'], '') <> ''
      AND ts >= (SELECT e FROM rng) - INTERVAL 300 SECOND AND ts <= (SELECT e FROM rng)
    GROUP BY labels
)
SELECT coalesce(labels['instance'], '') AS instance, coalesce(labels['name'], '') AS name,
       labels['image'] AS registry_image,
       labels['container_label_com_docker_compose_project'] AS label,
       labels['container_label_com_docker_compose_project_working_dir'] AS working_dir,
       labels['container_label_com_docker_compose_service'] AS service,
       (epoch_us((SELECT e FROM rng)) / 1e6 - start) / 86400.0 AS running
FROM latest WHERE CAST(start AS VARCHAR) NOT IN ('nan', '-nan')
