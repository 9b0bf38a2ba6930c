with fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
)
select draw_request_id, loan_id, cast(k as int) as draw_number, funding_date, amount from fd
