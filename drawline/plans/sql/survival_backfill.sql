with {product_entries}, {moves},
dates as (select cast(g as date) as as_of from generate_series(date '2020-01-01', date '2025-01-01', interval 1 year) s(g)),
funded as (
  select loan_id, funding_date as f, row_number() over (partition by loan_id order by draw_request_id) as k from draw_requests where pending = false
),
firsts as (select loan_id, max(f) filter (k = 1) as f1, list(f) as six from funded where k <= 6 group by loan_id),
listed as (select as_of, loan_id, f1, six from dates, firsts where f1 < as_of and loan_id in (select loan_id from loan_terms) and loan_id in (select loan_id from moves)),
defaults as (select loan_id, arg_min(installment_due_date, installment_id) as dd from installments where lagged_current_default group by loan_id),
owed as (
  select as_of, loan_id, sum(delta) filter (accounting_date < as_of) as p, sum(delta) filter (accounting_date < f1 + interval 1 month) as p1
  from listed join moves using (loan_id) group by all
)
select as_of, loan_id, f1 as funding1, len(list_filter(six, lambda x: x < as_of))::int as draws, case when dd < as_of then dd end as default_date,
  (case when dd < as_of then dd else as_of end - f1)::int as days,
  len(list_filter(range(1, 31), lambda m: f1 + to_months(m::int) < as_of))::int as months_observed,
  case when f1 + interval 1 month < as_of then cast(coalesce(p1, 0) as decimal(38,2)) end as principal_after_1, cast(coalesce(p, 0) as decimal(38,2)) as principal
from listed left join defaults using (loan_id) join owed using (as_of, loan_id)
