select route_id, book_city,
       min(case when one_producttype_name = '门票' then '单资源产品' else producttype_class_name end) as class,
       min(lowest_price) as lowest_price,
       count(*) as n_rows
from route_products
group by route_id, book_city
