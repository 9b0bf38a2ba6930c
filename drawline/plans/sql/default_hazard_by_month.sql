with s as (with {product_entries},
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
       where t.loan_id in (select loan_id from loans) and t.loan_id in (select loan_id from product_entries)), i as (select distinct * from installments),
fdft as (select x.loan_id, x.installment_due_date as default_date, x.current_default
         from i x where x.lagged_current_default = true
           and x.installment_id = (select min(y.installment_id) from i y where y.loan_id = x.loan_id and y.lagged_current_default = true)),
mat as (select x.loan_id, x.installment_due_date as maturity_date
        from i x where x.installment_id = (select max(y.installment_id) from i y where y.loan_id = x.loan_id)),
pm as (select lt.loan_id, lt.repayment_frequency, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 1) as f1 from lt)
select lt.loan_id, f.default_date, mat.maturity_date, f.current_default, lt.repayment_frequency,
  (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 1) as funding1, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 2) as funding2, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 3) as funding3, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 4) as funding4, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 5) as funding5, (select funding_date from fd where fd.loan_id = lt.loan_id and fd.k = 6) as funding6,
  case when cast(f1 + interval 1 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 1 month as date)) as decimal(38,2)) end as principal_after_1,
  case when cast(f1 + interval 2 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 2 month as date)) as decimal(38,2)) end as principal_after_2,
  case when cast(f1 + interval 3 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 3 month as date)) as decimal(38,2)) end as principal_after_3,
  case when cast(f1 + interval 4 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 4 month as date)) as decimal(38,2)) end as principal_after_4,
  case when cast(f1 + interval 5 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 5 month as date)) as decimal(38,2)) end as principal_after_5,
  case when cast(f1 + interval 6 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 6 month as date)) as decimal(38,2)) end as principal_after_6,
  case when cast(f1 + interval 7 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 7 month as date)) as decimal(38,2)) end as principal_after_7,
  case when cast(f1 + interval 8 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 8 month as date)) as decimal(38,2)) end as principal_after_8,
  case when cast(f1 + interval 9 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 9 month as date)) as decimal(38,2)) end as principal_after_9,
  case when cast(f1 + interval 10 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 10 month as date)) as decimal(38,2)) end as principal_after_10,
  case when cast(f1 + interval 11 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 11 month as date)) as decimal(38,2)) end as principal_after_11,
  case when cast(f1 + interval 12 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 12 month as date)) as decimal(38,2)) end as principal_after_12,
  case when cast(f1 + interval 13 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 13 month as date)) as decimal(38,2)) end as principal_after_13,
  case when cast(f1 + interval 14 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 14 month as date)) as decimal(38,2)) end as principal_after_14,
  case when cast(f1 + interval 15 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 15 month as date)) as decimal(38,2)) end as principal_after_15,
  case when cast(f1 + interval 16 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 16 month as date)) as decimal(38,2)) end as principal_after_16,
  case when cast(f1 + interval 17 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 17 month as date)) as decimal(38,2)) end as principal_after_17,
  case when cast(f1 + interval 18 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 18 month as date)) as decimal(38,2)) end as principal_after_18,
  case when cast(f1 + interval 19 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 19 month as date)) as decimal(38,2)) end as principal_after_19,
  case when cast(f1 + interval 20 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 20 month as date)) as decimal(38,2)) end as principal_after_20,
  case when cast(f1 + interval 21 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 21 month as date)) as decimal(38,2)) end as principal_after_21,
  case when cast(f1 + interval 22 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 22 month as date)) as decimal(38,2)) end as principal_after_22,
  case when cast(f1 + interval 23 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 23 month as date)) as decimal(38,2)) end as principal_after_23,
  case when cast(f1 + interval 24 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 24 month as date)) as decimal(38,2)) end as principal_after_24,
  case when cast(f1 + interval 25 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 25 month as date)) as decimal(38,2)) end as principal_after_25,
  case when cast(f1 + interval 26 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 26 month as date)) as decimal(38,2)) end as principal_after_26,
  case when cast(f1 + interval 27 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 27 month as date)) as decimal(38,2)) end as principal_after_27,
  case when cast(f1 + interval 28 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 28 month as date)) as decimal(38,2)) end as principal_after_28,
  case when cast(f1 + interval 29 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 29 month as date)) as decimal(38,2)) end as principal_after_29,
  case when cast(f1 + interval 30 month as date) < date '2025-01-01' then cast((select coalesce(sum(delta), 0) from d where d.loan_id = lt.loan_id and d.accounting_date < cast(f1 + interval 30 month as date)) as decimal(38,2)) end as principal_after_30
from pm lt left join fdft f on f.loan_id = lt.loan_id left join mat on mat.loan_id = lt.loan_id),
x as (select cast(m as int) as m, cast(funding1 + to_months(m) as date) as cut, cast(funding1 + to_months(m - 1) as date) as prev, default_date
      from s, range(1, 31) r(m) where funding1 is not null),
y as (select m, cut < date '2025-01-01' and not coalesce(default_date < prev, false) as at_risk,
        default_date >= prev and default_date < cut as hit from x)
select m, count(*) filter (where at_risk) as at_risk, count(*) filter (where at_risk and hit) as defaults,
  (count(*) filter (where at_risk and hit))::double / count(*) filter (where at_risk) as hazard
from y group by m having count(*) filter (where at_risk) > 0
