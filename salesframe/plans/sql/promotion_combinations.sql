-- Sets of two or more promotions that one percent or more of all promoted lines carry together.
WITH RECURSIVE l AS (
  SELECT row_number() OVER () AS n, status,
         list_filter(list_distinct(list_transform(string_split(promotion_ids, ','),
           lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))), lambda x: x <> '') AS names
  FROM order_lines WHERE promotion_ids IS NOT NULL
),
p AS (SELECT * FROM l WHERE len(names) > 0),
total AS (SELECT count(*) AS n FROM p),
one AS (SELECT name FROM (SELECT unnest(names) AS name FROM p) GROUP BY name HAVING count(*) * 100 >= (SELECT n FROM total)),
sets AS (
  SELECT [name] AS s FROM one
  UNION ALL
  SELECT list_append(sets.s, one.name) FROM sets JOIN one ON one.name > sets.s[-1]
  WHERE (SELECT count(*) FROM p WHERE list_has_all(p.names, list_append(sets.s, one.name))) * 100 >= (SELECT n FROM total)
)
SELECT array_to_string(s, ',') AS promotions, count(*) AS lines, 100.0 * count(*) / any_value(total.n) AS lines_pct,
       100.0 * count_if(coalesce(status = 'Cancelled', false)) / count(*) AS cancelled_pct
FROM sets JOIN p ON list_has_all(p.names, sets.s), total
WHERE len(s) > 1
GROUP BY s
