-- Every day of every month by itself.
with {product_entries}, {moves},
first as (select loan_id, date_trunc('month', min(accounting_date))::date as m0 from moves group by loan_id having m0 < date '2025-01-01'),
day as (select loan_id, m0, unnest(generate_series(m0, date '2024-12-31', interval 1 day))::date as d from first),
moved as (select loan_id, accounting_date as d, sum(delta) as delta from moves where d is not null group by all),
balance as (
  select loan_id, d, sum(coalesce(delta, 0)) over (partition by loan_id order by d) as principal
  from day left join moved using (loan_id, d)
),
mean as (select loan_id, date_trunc('month', d)::date as month, sum(principal)::double / count(*) as average_principal, count(*) as days from balance group by all),
interest as (
  select loan_id, date_trunc('month', accounting_date)::date as month,
    sum(case when ccd = 'interest_revenue' then amt else 0 end - case when dcd = 'interest_revenue' then amt else 0 end) as income
  from moves group by all
)
select loan_id, month, average_principal, cast(coalesce(income, 0) as decimal(38,2)) as interest_income,
  case when average_principal > 0 then coalesce(income, 0)::double / average_principal * 365 / days end as annual_yield
from mean left join interest using (loan_id, month)
