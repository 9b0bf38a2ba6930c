with i as (select distinct * from installments),
o as (select loan_id, installment_due_date, installment_id, current_default,
        row_number() over (partition by loan_id order by installment_due_date, installment_id) as seq from i),
dflt as (select *, seq - row_number() over (partition by loan_id order by seq) as grp from o where current_default = true),
sp as (select loan_id, grp, min(seq) as first_seq, arg_min(installment_due_date, seq) as spell_start,
         arg_max(installment_due_date, seq) as spell_end, count(*) as n from dflt group by loan_id, grp)
select loan_id, cast(row_number() over (partition by loan_id order by first_seq) as int) as spell_number,
       spell_start, spell_end, cast(n as int) as installments from sp
