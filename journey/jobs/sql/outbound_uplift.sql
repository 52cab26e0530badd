with days as (
    select cast(d as date) as day from range(timestamp '2023-07-06', timestamp '2023-07-28', interval 1 day) t(d)
), active as (
    select distinct try_cast(trim(vt_mapuid, E' \t\n\r\f\x0b') as bigint) as cust_id, cast(operate_time as date) as seen
    from page_views where regexp_full_match(trim(vt_mapuid, E' \t\n\r\f\x0b'), '[0-9]{1,18}')
), activity as (
    select a.cust_id, d.day, count(*) as n
    from active a join days d on a.seen between d.day - 15 and d.day - 1 group by 1, 2
), buyers as (
    select distinct o.cust_id, d.day
    from tour_orders o join days d on cast(o.create_time as date) between d.day + 1 and d.day + 14
    where o.dt = '20230810' and valid_flag = 1 and is_sub = 0 and distribution_flag in (0, 3, 4, 5)
      and cancel_flag = 0 and sign_flag = 1 and cancel_sign_flag = 0
), calls as (
    select distinct type, cust_id, cast(create_time as date) as day from outbound_effect
), called as (select distinct cust_id, day from calls
), everyone as (
    select c.cust_id, d.day, coalesce(a.n, 0) as activity, b.cust_id is not null as bought, k.cust_id is not null as called
    from cust_attrs c cross join days d
    left join activity a on a.cust_id = c.cust_id and a.day = d.day
    left join buyers b on b.cust_id = c.cust_id and b.day = d.day
    left join called k on k.cust_id = c.cust_id and k.day = d.day
), controls as (
    select day, activity, avg(cast(bought as int)) as rate from everyone where not called group by day, activity
)
select type, count(*) as calls, count(case when bought then 1 end) as converted, sum(rate) as expected,
       (count(case when bought then 1 end) - sum(rate)) / count(*) as uplift
from calls join everyone using (cust_id, day) join controls using (day, activity)
group by type
