-- uses: cell_rules
-- The order export as the producer sends it.
SELECT *, order_id || '-' || customer_id AS msg_key
FROM (
    SELECT row_id, [if(cell IS NULL OR cell IN missing_tokens, 'UNKNOWN', cell)
               FOR cell IN [COLUMNS(orders_raw.* EXCLUDE (row_id))]][1]
    FROM orders_raw, cell_rules
)
