with s as (
  select e.activity_id,
    cast(coalesce(sum(e.amount) filter (where l.ledger = 'financial'), 0) as decimal(38,2)) as financial_amount,
    cast(coalesce(sum(e.amount) filter (where l.ledger = 'memo'), 0) as decimal(38,2)) as memo_amount
  from entries e join ledgers l on l.ledger_id = e.ledger_id where l.ledger in ('financial', 'memo') group by e.activity_id)
select activity_id, financial_amount, memo_amount, cast(financial_amount - memo_amount as decimal(38,2)) as difference from s
