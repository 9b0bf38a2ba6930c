"""drawline: revolving credit line analytics on Spark.

From loans, loan terms, draw requests, installment schedules and a double-entry ledger, drawline sequences each
loan's draws, rebuilds outstanding principal at any day, measures how much of the remaining credit each draw used,
and produces a per-loan survival table (first default, maturity and monthly principal) plus the ledger, quality and
portfolio reports built on the same frames.

Every function takes and returns Spark DataFrames. Nothing passes rows through the Python driver.
"""

from drawline.sources.tables import LendingTables, load_lending_tables, read_table

__all__ = ["LendingTables", "load_lending_tables", "read_table"]
