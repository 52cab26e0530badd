select distinct on (order_id) order_id, cust_id, route_id, book_city, create_time, sign_date, cancel_flag, sign_flag,
       cancel_sign_flag, valid_flag, is_sub, distribution_flag, star_level, complaint_flag, complaint_time, dt
from tour_orders
order by order_id, dt desc
