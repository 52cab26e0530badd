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
, cohort as (select distinct cust_id from base
), attrs as (
    select user_id as cust_id,
           min(case when three_class_name = '性别' then feature_name end) as sex,
           min(case when three_class_name = '年龄' then feature_value end) as age,
           min(case when three_class_name = '年龄段' then feature_name end) as age_group,
           min(case when three_class_name = '手机号' then feature_value end) as tel_num,
           min(case when three_class_name = '所在省' then feature_name end) as user_province,
           min(case when three_class_name = '所在城市' then feature_name end) as user_city
    from profile_features group by user_id
), chans as (
    select user_id as cust_id, count(distinct three_class_name) as access_channel_cnt,
           string_agg(distinct three_class_name, ',' order by three_class_name) as access_channels
    from access_channels where feature_value = 1 group by user_id
), profile as (
    select c.cust_id, a.cust_type, a.cust_level, a.is_inside_staff, a.is_distribution, a.is_scalper,
           p.sex, p.age, p.age_group, p.tel_num, p.user_province, p.user_city, ch.access_channel_cnt, ch.access_channels
    from cohort c
    left join cust_attrs a on a.cust_id = c.cust_id
    left join attrs p on p.cust_id = c.cust_id
    left join chans ch on ch.cust_id = c.cust_id
)
, calls as (
    select distinct p.cust_id, k.status_start_time as t
    from phone_calls k join profile p
      on p.tel_num = case when length(k.cust_tel_no) > 11 then right(k.cust_tel_no, 11) else k.cust_tel_no end
    where k.dt between '20230615' and '20230731' and k.status = '通话'
), contacts as (
    select cust_id, 2 as place, 'calls' as channel, t from calls
    union all
    select cust_id, 3, 'robot', answer_time from robot_calls where dt between '20230615' and '20230731' and answer_flag = 1
    union all
    select cust_id, case channel when 'wecom' then 4 else 5 end, channel, msg_time
    from chat_messages where dt between '20230615' and '20230731' and channel in ('wecom', 'online_service')
)
, ranked as (
    select b.order_id, c.channel, c.t, row_number() over (partition by b.order_id order by c.t desc, c.place) as n
    from base b join contacts c on c.cust_id = b.cust_id and cast(c.t as date) between b.order_date - 15 and b.order_date - 1
)
select b.order_id, b.cust_id, b.executed_flag, b.order_date, r.channel, r.t as last_contact_time,
       date_diff('day', cast(r.t as date), b.order_date) as days_before
from base b left join ranked r on r.order_id = b.order_id and r.n = 1
where b.executed_flag in (1, 2)
