with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
)
select fd.loan_id, cast(m as int) as m, cast(fd.funding_date + to_months(m) as date) as cutoff,
       cast(fd.funding_date + to_months(m) as date) < date '2025-01-01' as observed
from fd, range(1, 31) r(m) where fd.k = 1 and fd.funding_date is not null
