with route_class as (
    select route_id, book_city,
           min(case when one_producttype_name = '门票' then '单资源产品' else producttype_class_name end) as cls
    from route_products group by route_id, book_city
), orders as (
    select distinct on (order_id) *, cast(create_time as date) as made,
           coalesce(cancel_flag = 0 and sign_flag = 1 and cancel_sign_flag = 0, false) as executed
    from tour_orders
    where dt = '20230810' and create_time < timestamp '2023-08-11 00:00:00' and valid_flag = 1 and is_sub = 0
      and distribution_flag in (0, 3, 4, 5) and cust_id in (select cust_id from cust_attrs)
), observed as (
    select cls, executed and sign_date <= date '2023-08-10' as signed,
           case when executed and sign_date <= date '2023-08-10' then greatest(sign_date - made, 0) else date '2023-08-10' - made end as days
    from orders join route_class using (route_id, book_city)
    where cls is not null and not (executed and sign_date is null)
), delays as (
    select cls, days, count(*) as signed from observed where signed group by cls, days
), risks as (
    select d.cls, d.days, d.signed, count(*) as at_risk
    from delays d join observed o on o.cls = d.cls and o.days >= d.days group by 1, 2, 3
)
select cls as producttype_class_name, days as delay_days, at_risk, signed,
       1 - product(1 - signed / at_risk) over (partition by cls order by days) as signed_share
from risks
