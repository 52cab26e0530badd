select cust_id, label, create_time, vocation_mark, travel_sign_amount
from outbound_effect
where dt between '20230706' and '20230906' and type in (1, 4) and order_mark_14 = 1
  and travel_sign_amount is not null and cust_id in (select cust_id from cust_attrs)
