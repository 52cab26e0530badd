with viewed as (
    select distinct try_cast(trim(vt_mapuid, E' \t\n\r\f\x0b') as bigint) as cust_id, product_id
    from page_views
    where regexp_full_match(trim(vt_mapuid, E' \t\n\r\f\x0b'), '[0-9]{1,18}') and product_id in (select route_id from route_products)
), members as (
    select * from viewed where cust_id between 1 and 1000000001
), viewers as (select product_id, count(*) as n from members group by product_id
), pairs as (
    select a.product_id as route_id, b.product_id as other_route_id, count(*) as common_viewers
    from members a join members b on a.cust_id = b.cust_id and a.product_id <> b.product_id
    group by 1, 2
), similar_pairs as (
    select p.*, common_viewers / (a.n + b.n - common_viewers) as similarity
    from pairs p join viewers a on a.product_id = route_id join viewers b on b.product_id = other_route_id
)
select route_id, row_number() over (partition by route_id order by similarity desc, common_viewers desc, other_route_id) as position,
       other_route_id, common_viewers, similarity
from similar_pairs
qualify position <= 10
