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
select * from servicechat_daily
