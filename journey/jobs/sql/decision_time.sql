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
, call_orders as (
    select o.order_id, c.cls
    from (select distinct on (order_id) order_id, route_id, book_city from tour_orders
          where dt = '20230731' and create_time >= timestamp '2023-06-01 00:00:00') o
    join route_class c on c.route_id = o.route_id and c.book_city = o.book_city
), calls as (
    select case when length(cust_tel_no) > 11 then right(cust_tel_no, 11) else cust_tel_no end as tel_num,
           cast(status_start_time as date) as call_date, status_time, calldir, order_id
    from phone_calls where dt between '20230615' and '20230731' and status = '通话'
), call_daily as (
    select p.cust_id, k.call_date, sum(k.status_time) as comm_duration, count(*) as comm_num,
           sum(case when k.calldir = '呼入' then 1 else 0 end) as active_comm_num,
           sum(case when co.cls = '度假产品' then 1 else 0 end) as vac_mention_num,
           sum(case when co.cls = '单资源产品' then 1 else 0 end) as single_mention_num
    from calls k join profile p on p.tel_num = k.tel_num
    left join call_orders co on co.order_id = k.order_id
    group by p.cust_id, k.call_date
)
, robot_daily as (
    select cust_id, cast(answer_time as date) as call_date, sum(call_time) as comm_duration, count(*) as comm_num,
           sum(case when generate_task_is = 1 and label <> 'D' then 1 else 0 end) as active_comm_num,
           0 as vac_mention_num, 0 as single_mention_num
    from robot_calls
    where dt between '20230615' and '20230731' and answer_flag = 1 and cust_id in (select cust_id from base)
    group by 1, 2
)
, workchat_daily as (
    select cust_id, cast(msg_time as date) as chat_date, cast(null as bigint) as comm_duration, count(*) as comm_num,
           sum(case when type = 1 then 1 else 0 end) as active_comm_num,
           sum(case when (content like '%商旅%' or content like '%跟团%' or content like '%自驾%' or content like '%自助%' or content like '%目的地服务%' or content like '%签证%' or content like '%团队%' or content like '%定制%' or content like '%游轮%' or content like '%旅拍%' or content like '%游%' or content like '%团%') then 1 else 0 end) as vac_mention_num,
           sum(case when (content like '%火车票%' or content like '%机票%' or content like '%酒店%' or content like '%百货%' or content like '%用车服务%' or content like '%高铁%' or content like '%票%' or content like '%硬座%' or content like '%软卧%' or content like '%卧铺%' or content like '%航班%') then 1 else 0 end) as single_mention_num
    from chat_messages
    where channel = 'wecom' and dt between '20230615' and '20230731' and cust_id in (select cust_id from base)
    group by 1, 2
), servicechat_daily as (
    select cust_id, cast(msg_time as date) as chat_date, cast(null as bigint) as comm_duration, count(*) as comm_num,
           sum(case when content like '%客人发送消息%' then 1 else 0 end) as active_comm_num,
           sum(case when (content like '%商旅%' or content like '%跟团%' or content like '%自驾%' or content like '%自助%' or content like '%目的地服务%' or content like '%签证%' or content like '%团队%' or content like '%定制%' or content like '%游轮%' or content like '%旅拍%' or content like '%游%' or content like '%团%') then 1 else 0 end) as vac_mention_num,
           sum(case when (content like '%火车票%' or content like '%机票%' or content like '%酒店%' or content like '%百货%' or content like '%用车服务%' or content like '%高铁%' or content like '%票%' or content like '%硬座%' or content like '%软卧%' or content like '%卧铺%' or content like '%航班%') then 1 else 0 end) as single_mention_num
    from chat_messages
    where channel = 'online_service' and dt between '20230615' and '20230731' and cust_id in (select cust_id from base)
    group by 1, 2
)
, views as (
    select distinct cast(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as bigint) as cust_id,
           cast(operate_time as date) as operate_date, product_id, residence_time, visitor_trace
    from page_views
    where dt between '20230615' and '20230731'
      and regexp_full_match(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g'), '[0-9]{1,18}')
), prod as (
    select route_id as product_id, min(lowest_price) as lowest_price,
           min(case when one_producttype_name = '门票' then '单资源产品' else producttype_class_name end) as cls
    from route_products group by route_id
), claims as (
    select distinct cust_id, cast(operate_time as date) as d from coupon_claims
    where collect_coupons_status = 1 and cast(operate_time as date) between date '2023-06-15' and date '2023-07-31'
), detail as (
    select b.cust_id, b.order_id, b.order_date, v.operate_date, v.product_id, v.residence_time, v.visitor_trace,
           p.lowest_price, p.cls, case when c.cust_id is not null then 1 else 0 end as coupon,
           case when v.operate_date between b.order_date - 15 and b.order_date - 1 then 1 else 0 end as browsing_flag
    from base b
    join views v on v.cust_id = b.cust_id
    left join prod p on p.product_id = v.product_id
    left join claims c on c.cust_id = v.cust_id and c.d = v.operate_date
)
, first_view as (
    select order_id, min(operate_date) as fv from detail where browsing_flag = 1 group by order_id
), days as (
    select cust_id, call_date as d from call_daily union select cust_id, call_date from robot_daily
    union select cust_id, chat_date from workchat_daily union select cust_id, chat_date from servicechat_daily
), first_contact as (
    select b.order_id, min(d.d) as fc from base b join days d on d.cust_id = b.cust_id
    where d.d between b.order_date - 15 and b.order_date - 1 group by b.order_id
)
select b.order_id, b.cust_id, b.order_date,
       cast(coalesce(b.order_date - least(coalesce(v.fv, c.fc), coalesce(c.fc, v.fv)), 0) as integer) as decision_time
from base b left join first_view v on v.order_id = b.order_id left join first_contact c on c.order_id = b.order_id
