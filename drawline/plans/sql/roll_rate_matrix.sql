with i as (select distinct * from installments),
o as (select loan_id, installment_due_date, installment_id,
        case when current_default then 'default' when not current_default then 'current' else 'unknown' end as st,
        lead(case when current_default then 'default' when not current_default then 'current' else 'unknown' end)
          over (partition by loan_id order by installment_due_date, installment_id) as nx
      from i),
c as (select st as from_state, nx as to_state, count(*) as transitions from o where nx is not null group by all)
select from_state, to_state, transitions, transitions::double / sum(transitions) over (partition by from_state) as share from c
