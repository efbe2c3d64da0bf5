-- Every line with the state named on most lines of its postal code.
WITH l AS (
  SELECT line_index, ship_state, ship_postal_code,
         nullif(upper(regexp_replace(ship_state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')), '') AS own,
         nullif(regexp_replace(ship_postal_code, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') IS NOT NULL AS has_code
  FROM order_lines
),
v AS (SELECT ship_postal_code AS code, own, count(*) AS n FROM l WHERE has_code AND own IS NOT NULL GROUP BY ALL),
w AS (SELECT code, own FROM v QUALIFY row_number() OVER (PARTITION BY code ORDER BY n DESC, own) = 1)
SELECT line_index, ship_state, ship_postal_code, coalesce(w.own, l.own) AS repaired_state
FROM l LEFT JOIN w ON w.code = l.ship_postal_code
