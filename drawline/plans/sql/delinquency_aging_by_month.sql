-- Every loan at every month start by itself.
with {product_entries}, {moves},
grid as (select cast(g as date) as month_start from generate_series(date '2018-01-01', date '2025-01-01', interval 1 month) s(g)),
owing as (select month_start, loan_id, sum(delta) as p from grid, moves where accounting_date < month_start group by all having p > 0),
due as (
  select month_start, loan_id, current_default, installment_due_date as d,
    row_number() over (partition by month_start, loan_id order by installment_due_date desc, installment_id desc) as back
  from grid, (select distinct * from installments) where installment_due_date < month_start
),
break as (select month_start, loan_id, coalesce(min(back) filter (current_default is not true), max(back) + 1) as broken from due group by all),
late as (select month_start, loan_id, month_start - d as days from due join break using (month_start, loan_id) where back = broken - 1),
rows as (
  select month_start, p, case when days is null then 'current' when days <= 30 then '1-30' when days <= 60 then '31-60' when days <= 90 then '61-90' else 'over 90' end as bucket
  from owing left join late using (month_start, loan_id)
)
select month_start, bucket, count(*) as loans, cast(sum(p) as decimal(38,2)) as principal,
  sum(p)::double / (sum(sum(p)) over (partition by month_start))::double as share
from rows group by month_start, bucket
