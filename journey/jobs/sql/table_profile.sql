select dt, count(*) as rows, count(distinct cust_id) as customers, count(distinct order_id) as orders
from tour_orders group by dt
