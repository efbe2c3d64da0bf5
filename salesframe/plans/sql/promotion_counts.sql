-- Token counts per distinct promotion list; valid tokens do not name the platform.
SELECT promotion_ids,
       len(string_split(promotion_ids, ','))::INTEGER AS all_tokens,
       len(list_filter(string_split(promotion_ids, ','), lambda x: NOT contains(lower(x), 'amazon')))::INTEGER AS valid_tokens
FROM (SELECT DISTINCT promotion_ids FROM order_lines WHERE promotion_ids IS NOT NULL)
