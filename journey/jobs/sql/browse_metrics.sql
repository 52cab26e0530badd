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
, w as (
    select order_id,
           min(operate_date) as first_operate_date,
           count(distinct operate_date) as browsing_days,
           count(visitor_trace) as pv,
           sum(residence_time) as browsing_time,
           count(distinct product_id) as browsing_products_cnt,
           (2 * cast(sum(cast(lowest_price as decimal(38, 6))) * 1000000 as hugeint) + 100 * count(lowest_price)) // (200 * count(lowest_price)) / 10000.0 as lowest_price_avg,
           sum(case when cls = '度假产品' then 1 else 0 end) as browsing_vac_prd_cnt,
           sum(case when cls = '单资源产品' then 1 else 0 end) as browsing_single_prd_cnt,
           count(distinct case when coupon = 1 then operate_date end) as collect_coupons_cnt
    from detail where browsing_flag = 1 group by order_id
)
select b.cust_id, b.order_id, b.order_date,
       case when w.order_id is not null then 1 else 0 end as browsing_flag,
       w.first_operate_date,
       coalesce(w.browsing_days, 0) as browsing_days,
       coalesce(w.pv, 0) as pv,
       coalesce(round(w.pv / w.browsing_days, 4), 0) as pv_daily_avg,
       coalesce(w.browsing_time, 0) as browsing_time,
       coalesce(round(w.browsing_time / w.browsing_days, 4), 0) as browsing_time_daily_avg,
       coalesce(w.browsing_products_cnt, 0) as browsing_products_cnt,
       coalesce(round(w.browsing_products_cnt / w.browsing_days, 4), 0) as browsing_products_cnt_daily_avg,
       w.lowest_price_avg,
       coalesce(w.browsing_vac_prd_cnt, 0) as browsing_vac_prd_cnt,
       coalesce(w.browsing_single_prd_cnt, 0) as browsing_single_prd_cnt,
       coalesce(w.collect_coupons_cnt, 0) as collect_coupons_cnt
from base b left join w on w.order_id = b.order_id
