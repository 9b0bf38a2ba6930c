select r.loan_id, r.draw_request_id, r.funding_date, r.amount
from draw_requests r
where r.pending = false
  and r.draw_request_id = (select min(draw_request_id) from draw_requests x where x.loan_id = r.loan_id and x.pending = false)
