with {product_entries},
d as (
  select loan_id, accounting_date,
         case when dcd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end
         - case when ccd in ('principal_current','principal_past_due','principal_called_due') then coalesce(amount, 0) else 0 end as delta
  from product_entries
), fd as (
  select draw_request_id, loan_id, funding_date, amount,
         row_number() over (partition by loan_id order by draw_request_id) as k
  from draw_requests where pending = false
), lt as (select distinct t.loan_id, t.original_credit_limit, t.repayment_frequency from loan_terms t
       where t.loan_id in (select loan_id from loans) and t.loan_id in (select loan_id from product_entries)), grid as (select cast(g as date) as month_start from generate_series(date '2018-01-01', date '2025-01-01', interval 1 month) s(g)),
lines as (select lt.loan_id, lt.original_credit_limit as lim, fd.funding_date as f1
          from lt join fd on fd.loan_id = lt.loan_id and fd.k = 1
          where lt.original_credit_limit > 0 and fd.funding_date is not null),
per as (select g.month_start, ln.loan_id, ln.lim,
          (select coalesce(sum(delta), 0) from d where d.loan_id = ln.loan_id and d.accounting_date < g.month_start) as p
        from grid g join lines ln on ln.f1 < g.month_start)
select g.month_start, count(per.loan_id) as lines, cast(coalesce(sum(per.p), 0) as decimal(38,2)) as principal,
       cast(coalesce(sum(per.lim), 0) as decimal(38,2)) as total_limit,
       case when count(per.loan_id) > 0 then sum(per.p)::double / sum(per.lim)::double end as usage
from grid g left join per on per.month_start = g.month_start group by g.month_start
