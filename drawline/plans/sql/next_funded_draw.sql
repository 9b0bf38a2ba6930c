with n as (
  select r.draw_request_id, r.loan_id, r.funding_date,
    (select min(x.draw_request_id) from draw_requests x
      where x.loan_id = r.loan_id and x.pending = false and x.draw_request_id > r.draw_request_id) as next_id
  from draw_requests r where r.pending = false
)
select n.draw_request_id, n.loan_id, n.next_id as next_draw_request_id, x.funding_date as next_funding_date,
       cast(x.funding_date - n.funding_date as int) as gap_days
from n left join draw_requests x on x.draw_request_id = n.next_id
