SELECT *, dense_rank() OVER (PARTITION BY question ORDER BY item) AS item_key FROM ${answer_items}
