with raw as (
    select distinct parent_province_name as raw_name, regexp_replace(parent_province_name, '^\s+|\s+$', '', 'g') as t
    from city_keys where parent_province_name is not null
), full_names as (
    select distinct t as fname from raw where t like '%省' or t like '%市'
)
select raw_name,
       case when t in (select fname from full_names) then t
            when t || '省' in (select fname from full_names) then t || '省'
            when t || '市' in (select fname from full_names) then t || '市'
            else t end as canonical
from raw
