select cust_id, cast(operate_time as date) as claim_date, count(*) as n_claims
from coupon_claims where collect_coupons_status = 1
group by 1, 2
