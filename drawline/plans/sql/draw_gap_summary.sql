with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
),
g as (select a.loan_id, cast(b.funding_date - a.funding_date as int) as gap
      from fd a join fd b on a.loan_id = b.loan_id and b.k = a.k + 1
      where a.funding_date is not null and b.funding_date is not null)
select loan_id, count(*) as gaps, min(gap) as min_gap, max(gap) as max_gap, avg(gap)::double as mean_gap
from g group by loan_id
