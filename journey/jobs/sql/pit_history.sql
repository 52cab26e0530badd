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
), orders as (
    select distinct on (order_id) * from tour_orders
    where dt = '20230810' and create_time >= timestamp '2023-07-26 00:00:00' and create_time < timestamp '2023-08-10 00:00:00'
      and valid_flag = 1 and is_sub = 0 and distribution_flag in (0, 3, 4, 5) and cust_id in (select cust_id from cohort)
)
select cust_id,
       sum(case when cancel_flag = 0 and sign_flag = 1 and cancel_sign_flag = 0 then 1 else 0 end) as executed_orders_count,
       coalesce(sum(complaint_flag), 0) as complaint_orders_count
from orders group by cust_id
