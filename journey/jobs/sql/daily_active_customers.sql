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
select dt, channel, count(*) as customers from members group by dt, channel
union all
select dt, 'any', count(distinct cust_id) from members group by dt
