with i as (select distinct * from installments),
fdft as (select x.loan_id, x.installment_due_date as default_date, x.current_default
         from i x where x.lagged_current_default = true
           and x.installment_id = (select min(y.installment_id) from i y where y.loan_id = x.loan_id and y.lagged_current_default = true)),
mat as (select x.loan_id, x.installment_due_date as maturity_date
        from i x where x.installment_id = (select max(y.installment_id) from i y where y.loan_id = x.loan_id))
select l.loan_id, f.default_date, f.current_default from (select distinct loan_id from i) l left join fdft f on f.loan_id = l.loan_id
