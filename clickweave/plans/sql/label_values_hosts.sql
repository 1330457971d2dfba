SELECT host, CAST(row_number() OVER (ORDER BY lower(host), host) AS INTEGER) AS position
FROM (SELECT DISTINCT coalesce(labels['instance'], '') AS host FROM metric_samples
      WHERE starts_with(metric, 'container') AND coalesce(labels['instance'], '') <> '')
