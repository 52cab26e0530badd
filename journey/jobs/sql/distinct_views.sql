with parsed as (
    select regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as t, operate_time, product_id, residence_time, visitor_trace
    from page_views
)
select distinct cast(t as bigint) as cust_id, cast(operate_time as date) as operate_date, product_id, residence_time, visitor_trace
from parsed
where regexp_full_match(t, '[0-9]{1,18}') and cast(t as bigint) between 1 and 1000000001
