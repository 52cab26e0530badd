with rows as (
    select * from outbound_effect
    where dt between '20230706' and '20230906' and cust_id in (select cust_id from cust_attrs)
)
select type, count(*) as calls,
       sum(case when order_mark_14 = 1 and travel_sign_amount is not null then 1 else 0 end) as converted,
       sum(case when order_mark_14 = 1 and travel_sign_amount is not null then 1 else 0 end) / count(*) as conversion_rate,
       coalesce(sum(case when order_mark_14 = 1 and travel_sign_amount is not null then travel_sign_amount end), 0) as signed_amount,
       count(distinct case when order_mark_14 = 1 and travel_sign_amount is not null then cust_id end) as customers
from rows group by type
