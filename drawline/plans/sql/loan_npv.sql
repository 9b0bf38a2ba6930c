with {product_entries}, {moves},
flows as (
  select loan_id, accounting_date as d, amt * ((dcd = 'cash')::int - (ccd = 'cash')::int) as money
  from moves where accounting_date < date '2025-01-01' and (dcd = 'cash') <> (ccd = 'cash')
),
starts as (select loan_id, min(d) as start from flows group by loan_id),
owed as (select loan_id, sum(delta) as owed from moves where accounting_date < date '2025-01-01' group by loan_id),
flow_types as (
  select loan_id, sum(amt) filter (dcd = 'cash') as received, sum(amt) filter (ccd = 'cash') as paid_out
  from moves where accounting_date < date '2025-01-01' and (dcd = 'cash') <> (ccd = 'cash') group by loan_id
),
worth as (select loan_id, start, sum(money::double / power(1.1, (d - start) / 365)) as npv from flows join starts using (loan_id) group by all)
select loan_id, start, cast(coalesce(received, 0) as decimal(38,2)) as received, cast(coalesce(paid_out, 0) as decimal(38,2)) as paid_out,
  npv, npv + owed::double / power(1.1, (date '2025-01-01' - start) / 365) as npv_if_repaid
from worth join flow_types using (loan_id) join owed using (loan_id)
