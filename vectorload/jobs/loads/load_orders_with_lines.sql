-- Each order with its customer and its lines in order.
WITH lines AS (
    SELECT l_orderkey,
           list({'number': l_linenumber, 'quantity': l_quantity, 'shipped': l_shipdate}
                ORDER BY l_linenumber NULLS FIRST, l_quantity NULLS FIRST, l_shipdate NULLS FIRST) AS lines
    FROM lineitem
    GROUP BY l_orderkey
)
SELECT o_orderkey,
       strftime(coalesce(o_orderdate::DATE, DATE '1970-01-01'), '%Y-%m-%d') || 'T00:00:00Z' AS order_date,
       coalesce(o_totalprice, 0) AS total_price,
       c_custkey IS NOT NULL AS has_customer,
       c_name AS customer_name,
       coalesce([l.number FOR l IN lines.lines], []) AS line_numbers,
       coalesce([l.quantity FOR l IN lines.lines], []) AS quantities,
       coalesce([strftime(l.shipped, '%Y-%m-%d') || 'T00:00:00Z' FOR l IN lines.lines], []) AS ship_dates
FROM orders
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN lines ON l_orderkey = o_orderkey
