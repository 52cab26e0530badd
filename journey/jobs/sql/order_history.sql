with route_class as (
    select route_id, book_city,
           min(case when one_producttype_name = '门票' then '单资源产品' else producttype_class_name end) as cls
    from route_products group by route_id, book_city
), snap as (
    select distinct on (order_id) *
    from tour_orders
    where dt = '20230731' and create_time >= timestamp '2023-07-01 00:00:00'
      and valid_flag = 1 and is_sub = 0 and distribution_flag in (0, 3, 4, 5)
      and cust_id in (select cust_id from cust_attrs)
), flagged as (
    select s.*, c.cls, coalesce(s.cancel_flag = 0 and s.sign_flag = 1 and s.cancel_sign_flag = 0, false) as ex
    from snap s left join route_class c on s.route_id = c.route_id and s.book_city = c.book_city
), base as (
    select cust_id, order_id, create_time,
           case when ex then sign_date end as executed_date,
           case when ex and cls = '度假产品' then 1 when ex and cls = '单资源产品' then 2 else 0 end as executed_flag,
           coalesce(case when ex then sign_date end, cast(create_time as date)) as order_date,
           route_id, cls as producttype_class_name, star_level, complaint_flag, complaint_time
    from flagged
)
select o.cust_id, o.order_id, o.executed_date, o.executed_flag, o.order_date,
       (select count(distinct b.order_id) from base b where b.cust_id = o.cust_id and b.executed_date between o.order_date - 15 and o.order_date - 1) as executed_orders_count,
       (select count(distinct b.order_id) from base b where b.cust_id = o.cust_id and cast(b.complaint_time as date) between o.order_date - 15 and o.order_date) as complaint_orders_count
from base o
