-- The products that have a category and a price, with both as they were before repricing.
SELECT *, category AS spelling,
       price::DOUBLE::FLOAT::DOUBLE AS list_price FROM products WHERE category IS NOT NULL AND price IS NOT NULL
