with parsed as (
    select regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as t, operate_time, product_id from page_views
), views as (
    select distinct cast(t as bigint) as cust_id, cast(operate_time as date) as day, product_id as route_id
    from parsed where regexp_full_match(t, '[0-9]{1,18}') and product_id is not null
), seen as (
    select * from views where cust_id in (select cust_id from cust_attrs)
), latest as (
    select * from tour_orders qualify row_number() over (partition by order_id order by dt desc) = 1
), stages as (
    select v.route_id, v.cust_id, count(o.order_id) > 0 as ordered,
           coalesce(bool_or(o.cancel_flag = 0 and o.sign_flag = 1 and o.cancel_sign_flag = 0), false) as bought
    from seen v left join latest o
      on o.route_id = v.route_id and o.cust_id = v.cust_id and o.valid_flag = 1 and o.is_sub = 0
     and o.distribution_flag in (0, 3, 4, 5) and v.day between cast(o.create_time as date) - 15 and cast(o.create_time as date)
    group by all
)
select route_id, count(*) as viewers, count(*) filter (ordered) as orderers, count(*) filter (bought) as buyers,
       count(*) filter (ordered) / count(*) as order_rate, count(*) filter (bought) / count(*) as buy_rate
from stages group by route_id
