with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
),
pl as (select loan_id, sum(delta) filter (where accounting_date < date '2025-01-01') as p from d group by loan_id),
t as (select distinct loan_id, original_credit_limit from loan_terms)
select l.account_id, count(*) as loans, cast(coalesce(sum(pl.p), 0) as decimal(38,2)) as principal,
       cast(sum(t.original_credit_limit) as decimal(38,2)) as total_limit
from loans l left join pl on pl.loan_id = l.loan_id left join t on t.loan_id = l.loan_id
where l.product_id = 6 group by l.account_id
