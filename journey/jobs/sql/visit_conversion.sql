with views as (
    select distinct try_cast(trim(vt_mapuid, E' \t\n\r\f\x0b') as bigint) as cust_id, operate_time, product_id, residence_time, visitor_trace, platform
    from page_views
    where regexp_full_match(trim(vt_mapuid, E' \t\n\r\f\x0b'), '[0-9]{1,18}')
), marked as (
    select *, case when operate_time <= lag(operate_time) over (partition by cust_id order by operate_time) + interval 30 minute then 0 else 1 end as begins
    from views where cust_id between 1 and 1000000001
), numbered as (
    select *, sum(begins) over (partition by cust_id order by operate_time range unbounded preceding) as n from marked
), visits as (
    select cust_id, n, min(operate_time) as visit_start, max(operate_time) as visit_end, count(*) as views, count(distinct product_id) as products
    from numbered group by cust_id, n
), firsts as (
    select distinct on (cust_id, n) cust_id, n, product_id as first_product_id
    from numbered where product_id is not null order by cust_id, n, operate_time, product_id
), latest as (
    select distinct on (order_id) * from tour_orders order by order_id, dt desc
), orders as (
    select *, coalesce(cancel_flag = 0 and sign_flag = 1 and cancel_sign_flag = 0, false) as bought
    from latest where valid_flag = 1 and is_sub = 0 and distribution_flag in (0, 3, 4, 5)
)
select v.cust_id, visit_start, visit_end, views, products, any_value(first_product_id) as first_product_id,
       count(o.order_id) as orders, count(case when o.bought then 1 end) as buys
from visits v
left join firsts f on f.cust_id = v.cust_id and f.n = v.n
left join orders o on o.cust_id = v.cust_id and o.create_time between visit_start and visit_end + interval 30 minute
group by v.cust_id, visit_start, visit_end, views, products
