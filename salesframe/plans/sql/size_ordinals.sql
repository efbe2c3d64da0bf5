-- Size-chart rank (unknown sizes one past the last rank) and line count per trimmed size.
WITH s AS (
  SELECT coalesce(regexp_replace(size, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS size, count(*) AS lines
  FROM order_lines GROUP BY 1
)
SELECT s.size, coalesce(c.size_rank, (SELECT max(size_rank) + 1 FROM size_chart))::INTEGER AS size_rank, s.lines
FROM s LEFT JOIN size_chart c ON s.size = c.size
