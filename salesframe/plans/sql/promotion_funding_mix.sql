-- Lines, lines with a real amount and amount total per month and per number of platform-funded and seller-funded promotion tokens.
WITH t AS (
  SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}')
              THEN try_cast('20' || split_part(order_date, '-', 3) || '-' || lpad(split_part(order_date, '-', 1), 2, '0')
                            || '-' || lpad(split_part(order_date, '-', 2), 2, '0') AS DATE) END AS d,
         CASE WHEN promotion_ids IS NULL THEN 0 ELSE len(string_split(promotion_ids, ',')) END AS all_tokens,
         CASE WHEN promotion_ids IS NULL THEN 0
              ELSE len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon'))) END AS seller_tokens,
         CASE WHEN amount IS NULL OR isnan(amount) THEN NULL ELSE amount END AS amount
  FROM order_lines
)
SELECT month(d) AS month, all_tokens - seller_tokens AS platform_tokens, seller_tokens,
       count(*) AS lines, count(amount) AS amounts,
       CAST(sum(CAST(amount AS DECIMAL(38, 4))) AS DOUBLE) AS amount_sum
FROM t
GROUP BY month(d), all_tokens - seller_tokens, seller_tokens
