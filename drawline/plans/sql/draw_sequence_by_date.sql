with fd as (
  select draw_request_id, loan_id, funding_date,
         row_number() over (partition by loan_id order by funding_date asc nulls last, draw_request_id) as k,
         row_number() over (partition by loan_id order by draw_request_id) as k_id
  from draw_requests where pending = false
), by_date as (
  select loan_id,
    max(case when k = 1 then draw_request_id end) as draw1,
    max(case when k = 2 then draw_request_id end) as draw2,
    max(case when k = 3 then draw_request_id end) as draw3,
    max(case when k = 4 then draw_request_id end) as draw4,
    max(case when k = 5 then draw_request_id end) as draw5,
    max(case when k = 6 then draw_request_id end) as draw6,
    max(case when k = 1 then funding_date end) as f1,
    max(case when k = 2 then funding_date end) as f2,
    max(case when k = 3 then funding_date end) as f3,
    max(case when k = 4 then funding_date end) as f4,
    max(case when k = 5 then funding_date end) as f5,
    max(case when k = 6 then funding_date end) as f6
  from fd group by loan_id
), by_id as (
  select loan_id,
    max(case when k_id = 1 then draw_request_id end) as i1,
    max(case when k_id = 2 then draw_request_id end) as i2,
    max(case when k_id = 3 then draw_request_id end) as i3,
    max(case when k_id = 4 then draw_request_id end) as i4,
    max(case when k_id = 5 then draw_request_id end) as i5,
    max(case when k_id = 6 then draw_request_id end) as i6
  from fd group by loan_id
)
select l.loan_id, l.account_id,
  d.draw1, d.draw2, d.draw3, d.draw4, d.draw5, d.draw6,
  cast(d.f2 - d.f1 as int) as time_between_1_2,
  cast(d.f3 - d.f2 as int) as time_between_2_3,
  cast(d.f4 - d.f3 as int) as time_between_3_4,
  cast(d.f5 - d.f4 as int) as time_between_4_5,
  cast(d.f6 - d.f5 as int) as time_between_5_6,
  not (d.draw1 is not distinct from i.i1 and d.draw2 is not distinct from i.i2 and d.draw3 is not distinct from i.i3
       and d.draw4 is not distinct from i.i4 and d.draw5 is not distinct from i.i5 and d.draw6 is not distinct from i.i6)
    as order_changed
from loans l
left join by_date d on d.loan_id = l.loan_id
left join by_id i on i.loan_id = l.loan_id
where l.loan_id in (select loan_id from loan_terms)
