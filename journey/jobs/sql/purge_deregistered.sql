with phones as (
    select feature_value as number, user_id in (select cust_id from cust_attrs) as registered, user_id between 1 and 1000000001 as member
    from profile_features where three_class_name = '手机号' and feature_value is not null
), gone_numbers as (
    select number from phones group by number having not bool_or(registered) and bool_or(member)
), flagged as (
    select 'tour_orders' as table_name, cust_id from tour_orders
    union all select 'profile_features', user_id from profile_features
    union all select 'access_channels', user_id from access_channels
    union all select 'page_views', case when regexp_full_match(trim(vt_mapuid, E' \t\n\r\f\x0b'), '[0-9]{1,18}')
                                        then try_cast(trim(vt_mapuid, E' \t\n\r\f\x0b') as bigint) end from page_views
    union all select 'coupon_claims', cust_id from coupon_claims
    union all select 'robot_calls', cust_id from robot_calls
    union all select 'chat_messages', cust_id from chat_messages
    union all select 'outbound_effect', cust_id from outbound_effect
), is_gone as (
    select table_name, coalesce(cust_id between 1 and 1000000001 and cust_id not in (select cust_id from cust_attrs), false) as gone from flagged
    union all
    select 'phone_calls',
           coalesce(case when length(cust_tel_no) > 11 then right(cust_tel_no, 11) else cust_tel_no end in (select number from gone_numbers), false)
           or coalesce(order_id in (select order_id from tour_orders
                                    where cust_id between 1 and 1000000001 and cust_id not in (select cust_id from cust_attrs)), false)
    from phone_calls
)
select table_name, count(*) as rows_before, count(case when gone then 1 end) as rows_removed from is_gone group by table_name
