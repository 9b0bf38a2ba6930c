with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
)
select a.loan_id, cast(a.k as int) as from_draw_number, cast(b.funding_date - a.funding_date as int) as gap_days
from fd a join fd b on a.loan_id = b.loan_id and b.k = a.k + 1
