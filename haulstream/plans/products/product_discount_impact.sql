-- uses: priced_products as listed_products, repriced_products
SELECT category, count(*) AS product_count, count(DISTINCT spelling) AS spelling_count, sum(list_price) AS list_total,
       sum(price) AS final_total, min(price) AS min_price, max(price) AS max_price
FROM repriced_products
GROUP BY category
