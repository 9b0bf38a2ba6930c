-- Every line and month of its life by itself.
with {product_entries}, {moves},
flows as (
  select loan_id, accounting_date as d, amt * (dcd = 'cash')::int as money_in, amt * (ccd = 'cash')::int as money_out
  from moves where accounting_date < date '2025-01-01' and (dcd = 'cash') <> (ccd = 'cash')
),
lines as (
  select loan_id, lim::double as lim, min(d) as start from flows
  join (select distinct loan_id, original_credit_limit as lim from loan_terms) using (loan_id) where lim > 0 group by all
),
ages as (
  select loan_id, lim, m, (start + to_months(m - 1))::date as a, (start + to_months(m))::date as b
  from lines, range(1, 31) r(m) where b <= date '2025-01-01'
),
cash as (select loan_id, m, sum(money_in)::double as i, sum(money_out)::double as o from ages join flows using (loan_id) where d >= a and d < b group by all),
debt as (select loan_id, m, sum(delta)::double as p from ages join moves using (loan_id) where accounting_date < b group by all),
means as (
  select m::int as m, count(*) as lines, avg(coalesce(i, 0) / lim) as received, avg(coalesce(o, 0) / lim) as paid_out, avg(coalesce(p, 0) / lim) as owed
  from ages left join cash using (loan_id, m) left join debt using (loan_id, m) group by m
)
select *, sum((received - paid_out) / power(1.1, m / 12)) over (order by m) as npv, npv + owed / power(1.1, m / 12) as npv_if_repaid from means
