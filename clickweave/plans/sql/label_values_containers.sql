SELECT DISTINCT coalesce(labels['name'], '') AS name FROM metric_samples
WHERE starts_with(metric, 'container') AND coalesce(labels['name'], '') <> ''
