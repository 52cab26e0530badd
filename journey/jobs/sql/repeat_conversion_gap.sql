WITH latest AS (
    SELECT * FROM tour_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY dt DESC) = 1
), class AS (
    SELECT route_id, book_city,
           min(CASE WHEN one_producttype_name = '门票' THEN '单资源产品' ELSE producttype_class_name END) AS class
    FROM route_products GROUP BY route_id, book_city
), converted AS (
    SELECT o.cust_id, o.order_id, o.sign_date AS executed_date,
           lag(o.order_id) OVER w AS previous_order_id, lag(o.sign_date) OVER w AS previous_date
    FROM latest o JOIN class c ON c.route_id = o.route_id AND c.book_city = o.book_city
    WHERE o.valid_flag = 1 AND o.is_sub = 0 AND o.distribution_flag IN (0, 3, 4, 5)
      AND o.cancel_flag = 0 AND o.sign_flag = 1 AND o.cancel_sign_flag = 0 AND o.sign_date IS NOT NULL
      AND c.class = '度假产品' AND o.cust_id IN (SELECT cust_id FROM cust_attrs)
    WINDOW w AS (PARTITION BY o.cust_id ORDER BY o.sign_date, o.order_id)
)
SELECT cust_id, order_id, executed_date, previous_order_id, previous_date, date_diff('day', previous_date, executed_date) AS gap_days
FROM converted WHERE previous_order_id IS NOT NULL
