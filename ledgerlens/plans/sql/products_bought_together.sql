-- Each stock code's ten most frequent partners in orders, with confidence and lift.
-- uses: sale_lines
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY stockcode) AS orders
    FROM (SELECT DISTINCT invoice, stockcode FROM sale_lines WHERE quantity > 0)
)
SELECT own.stockcode,
       (row_number() OVER (PARTITION BY own.stockcode ORDER BY count(*) DESC, other.stockcode))::INTEGER
           AS list_position,
       other.stockcode AS partner_stockcode, count(*) AS shared_orders, count(*) / own.orders AS confidence,
       count(*) / own.orders / (other.orders / (SELECT count(DISTINCT invoice) FROM items)) AS lift
FROM items own JOIN items other ON own.invoice = other.invoice AND own.stockcode <> other.stockcode
GROUP BY own.stockcode, own.orders, other.stockcode, other.orders
QUALIFY list_position <= 10
