with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
), grid as (select cast(g as date) as month_start from generate_series(date '2018-01-01', date '2025-01-01', interval 1 month) s(g)),
per as (select g.month_start, d.loan_id, sum(d.delta) filter (where d.accounting_date < g.month_start) as p
        from grid g cross join (select distinct loan_id from d) l join d on d.loan_id = l.loan_id
        group by g.month_start, d.loan_id)
select g.month_start, cast(coalesce(sum(p), 0) as decimal(38,2)) as total_principal,
       count(*) filter (where coalesce(p, 0) <> 0) as loans_nonzero
from grid g left join per on per.month_start = g.month_start group by g.month_start
