-- uses: stored_orders
SELECT * FROM stored_orders
