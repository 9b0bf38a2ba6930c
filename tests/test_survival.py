from datetime import date
from decimal import Decimal

from drawline.operators.survival import survival_table


def test_balances_are_written_before_the_last_joins(spark):
    """The result's own plan joins written tables only, so its tasks do not hold the sorts of the balances as well."""
    day = date(2020, 1, 1)
    wide = spark.createDataFrame([(1, "monthly", day), (2, None, None)], "loan_id long, repayment_frequency string, funding1 date")
    daily = spark.createDataFrame([(1, day, Decimal(5)), (2, day, Decimal(7))], "loan_id long, accounting_date date, delta decimal(38,2)")
    outcomes = spark.createDataFrame([(1, None, day, False)], "loan_id long, default_date date, maturity_date date, current_default boolean")
    found = survival_table(wide, daily, outcomes, "2021-01-01", n_months=1, n_draws=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2 and "Aggregate" not in plan
    assert {(r["loan_id"], r["maturity_date"], r["principal_after_1"]) for r in found.collect()} == {(1, day, Decimal(5)), (2, None, None)}
