with ids as (
    select dt, 'views' as channel, case when regexp_full_match(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g'), '[0-9]{1,18}')
           then cast(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as bigint) end as cust_id from page_views
    union all
    select k.dt, 'calls', p.user_id
    from (select dt, case when length(cust_tel_no) > 11 then right(cust_tel_no, 11) else cust_tel_no end as tel_num
          from phone_calls where cust_tel_no is not null) k
    join profile_features p on p.three_class_name = '手机号' and p.feature_value = k.tel_num
    union all
    select dt, 'robot', cust_id from robot_calls
    union all
    select dt, channel, cust_id from chat_messages where channel in ('wecom', 'online_service')
), members as (
    select distinct dt, channel, cust_id from ids where cust_id between 1 and 1000000001
)
, cohort as (select distinct cust_id from members where dt = '20230809'
), scored as (
    select c.cust_id from cohort c join cust_attrs a on a.cust_id = c.cust_id
    where a.is_inside_staff = 0 and a.is_distribution = 0 and a.is_scalper = 0
), route_class as (
    select route_id, book_city,
           min(case when one_producttype_name = '门票' then '单资源产品' else producttype_class_name end) as cls
    from route_products group by route_id, book_city
), orders as (
    select distinct on (order_id) * from tour_orders
    where dt = '20230810' and create_time >= timestamp '2023-08-10 00:00:00'
      and valid_flag = 1 and is_sub = 0 and distribution_flag in (0, 3, 4, 5)
), conv as (
    select o.cust_id, count(*) as n from orders o join route_class r on r.route_id = o.route_id and r.book_city = o.book_city
    where o.cancel_flag = 0 and o.sign_flag = 1 and o.cancel_sign_flag = 0 and r.cls = '度假产品'
    group by o.cust_id
)
select s.cust_id, case when coalesce(c.n, 0) > 0 then 1 else 0 end as cust_executed_flag, coalesce(c.n, 0) as executed_count
from scored s left join conv c on c.cust_id = s.cust_id
