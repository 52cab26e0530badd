select cust_id, msg_time, channel,
       case when (content like '%商旅%' or content like '%跟团%' or content like '%自驾%' or content like '%自助%' or content like '%目的地服务%' or content like '%签证%' or content like '%团队%' or content like '%定制%' or content like '%游轮%' or content like '%旅拍%' or content like '%游%' or content like '%团%') then 1 else 0 end as vac_mention,
       case when (content like '%火车票%' or content like '%机票%' or content like '%酒店%' or content like '%百货%' or content like '%用车服务%' or content like '%高铁%' or content like '%票%' or content like '%硬座%' or content like '%软卧%' or content like '%卧铺%' or content like '%航班%') then 1 else 0 end as single_mention
from chat_messages
