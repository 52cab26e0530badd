select distinct p.feature_value as tel_num, p.user_id as cust_id
from profile_features p
join (select distinct case when length(cust_tel_no) > 11 then right(cust_tel_no, 11) else cust_tel_no end as tel_num
      from phone_calls where cust_tel_no is not null) k on k.tel_num = p.feature_value
where p.three_class_name = '手机号' and p.feature_value is not null
