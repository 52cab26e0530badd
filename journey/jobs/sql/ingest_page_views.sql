select distinct cast(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as bigint) as cust_id, operate_time,
       cast(operate_time as date) as operate_date, product_id, residence_time, visitor_trace, platform, dt
from page_views
where regexp_full_match(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g'), '[0-9]{1,18}')
  and cast(regexp_replace(vt_mapuid, '^\s+|\s+$', '', 'g') as bigint) between 1 and 1000000001
  and operate_time is not null and product_id is not null and residence_time between 0 and 86400
