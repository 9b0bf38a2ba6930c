with {product_entries}, {moves},
first as (select loan_id, date_trunc('month', min(accounting_date))::date as m0 from moves group by loan_id having m0 < date '2025-01-01'),
months as (select loan_id, unnest(generate_series(m0, date '2024-12-01', interval 1 month))::date as month from first),
sums as (
  select loan_id, month,
    sum(delta) filter (accounting_date < month) as opening,
    sum(delta) filter (accounting_date < month + interval 1 month) as closing,
    sum(delta) filter (accounting_date >= month and accounting_date < month + interval 1 month and activity_type = 'draw') as drawn,
    -sum(delta) filter (accounting_date >= month and accounting_date < month + interval 1 month and activity_type in ('payment', 'reversal')) as repaid,
    sum(delta) filter (accounting_date >= month and accounting_date < month + interval 1 month and activity_type not in ('draw', 'payment', 'reversal')) as other,
    sum(amt * ((ccd = 'interest_revenue')::int - (dcd = 'interest_revenue')::int)) filter (accounting_date >= month and accounting_date < month + interval 1 month) as interest,
    sum(amt * ((ccd = 'fee_revenue')::int - (dcd = 'fee_revenue')::int)) filter (accounting_date >= month and accounting_date < month + interval 1 month) as fees
  from months join moves using (loan_id) group by all
),
limits as (select distinct loan_id, original_credit_limit as lim from loan_terms)
select loan_id, month, cast(coalesce(opening, 0) as decimal(38,2)) as opening_principal, cast(coalesce(drawn, 0) as decimal(38,2)) as drawn,
  cast(coalesce(repaid, 0) as decimal(38,2)) as repaid, cast(coalesce(other, 0) as decimal(38,2)) as other_changes,
  cast(coalesce(closing, 0) as decimal(38,2)) as closing_principal, cast(coalesce(interest, 0) as decimal(38,2)) as interest_charged,
  cast(coalesce(fees, 0) as decimal(38,2)) as fees_charged, cast(lim - coalesce(closing, 0) as decimal(38,2)) as available_credit,
  (select min(installment_due_date) from installments i where i.loan_id = sums.loan_id and installment_due_date >= month + interval 1 month) as next_due_date
from sums left join limits using (loan_id)
