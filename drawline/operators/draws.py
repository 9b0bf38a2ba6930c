"""Draw sequencing: which funded draws a loan made, in what order, how far apart and for how much.

A funded draw is a draw request with ``pending = false``; a NULL flag is not funded. A loan's funded draws are
numbered by ``draw_request_id``, not by funding date, so gaps between consecutive draws can be negative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawline.functions.columns import date_diff, zero_if_null_total
from drawline.operators.joins import first_match
from drawline.operators.sequence import number_within_key, pair_with_next
from drawline.sources.tables import LendingTables

N_DRAWS = 6
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
# percentile_approx accuracy: rank error at most 1/ACCURACY of the values.
ACCURACY = 10_000


def funded(draw_requests: DataFrame) -> DataFrame:
    """Draw requests with pending = false (NULL pending is not funded)."""
    return draw_requests.where(F.col("pending") == F.lit(False))


def first_draws(draw_requests: DataFrame, n_draws: int = N_DRAWS, by_date: bool = False) -> DataFrame:
    """The first n_draws funded draws of each loan by id, long form: loan_id, n, id, funding_date, amount.

    With ``by_date`` the draws are numbered by funding date instead (undated draws last, ties by id).
    The rank filter becomes a per-key limit that Spark applies before and after the shuffle, so a loan with a very
    large number of draws ships at most n_draws rows per map task.
    """
    order = [F.col("funding_date").asc_nulls_last(), F.col("draw_request_id")] if by_date else ["draw_request_id"]
    w = Window.partitionBy("loan_id").orderBy(*order)
    return (
        funded(draw_requests)
        .select("loan_id", "draw_request_id", "funding_date", "amount", F.row_number().over(w).alias("n"))
        .where(F.col("n") <= n_draws)
    )


def widen_draws(first: DataFrame, n_draws: int = N_DRAWS) -> DataFrame:
    """One row per loan with drawK, fundingK, amountK and time_between_K_K+1 columns."""
    cols = []
    for k in range(1, n_draws + 1):
        at_k = F.col("n") == k
        cols += [
            F.max(F.when(at_k, F.col("draw_request_id"))).alias(f"draw{k}"),
            F.max(F.when(at_k, F.col("funding_date"))).alias(f"funding{k}"),
            F.max(F.when(at_k, F.col("amount"))).alias(f"amount{k}"),
        ]
    wide = first.groupBy("loan_id").agg(*cols)
    gaps = [
        date_diff(F.col(f"funding{k + 1}"), F.col(f"funding{k}")).alias(f"time_between_{k}_{k + 1}")
        for k in range(1, n_draws)
    ]
    return wide.select("*", *gaps)


def loans_with_terms(t: LendingTables) -> DataFrame:
    """Loans that have terms, with the terms' limit and frequency (repeated terms rows count once)."""
    return t.loans.select("loan_id", "account_id").join(
        t.terms.select("loan_id", "original_credit_limit", "repayment_frequency"), "loan_id", "inner"
    )


def wide_draws(t: LendingTables, n_draws: int = N_DRAWS) -> DataFrame:
    """Every loan with terms, of any product, with its first n_draws funded draws widened (NULL when absent).

    This is the staged frame behind the draw sequence, the draw amounts and the survival table's funding dates.
    """
    return loans_with_terms(t).join(widen_draws(first_draws(t.draw_requests, n_draws), n_draws), "loan_id", "left")


def draw_sequence_columns(n_draws: int = N_DRAWS) -> list[str]:
    return (
        ["loan_id", "account_id"]
        + [f"draw{k}" for k in range(1, n_draws + 1)]
        + [f"time_between_{k}_{k + 1}" for k in range(1, n_draws)]
    )


def draw_sequence(wide: DataFrame, n_draws: int = N_DRAWS) -> DataFrame:
    """Ids of the first n_draws funded draws and the signed days between consecutive ones, per loan with terms."""
    return wide.select(*draw_sequence_columns(n_draws))


def draw_sequence_by_date(t: LendingTables, n_draws: int = N_DRAWS) -> DataFrame:
    """The draw sequence with draws numbered by funding date, and whether that order differs from the id order.

    One row per loan with terms: the ids of its first n_draws funded draws by funding date (undated draws last,
    ties by id), the days between consecutive ones, and ``order_changed``, true when any of the n_draws positions
    holds a different draw than under the id order. It sizes how much numbering by id moves gaps and balances.
    """
    by_date = widen_draws(first_draws(t.draw_requests, n_draws, by_date=True), n_draws)
    by_id = widen_draws(first_draws(t.draw_requests, n_draws), n_draws).select(
        "loan_id", *[F.col(f"draw{k}").alias(f"_by_id{k}") for k in range(1, n_draws + 1)]
    )
    same = [F.col(f"draw{k}").eqNullSafe(F.col(f"_by_id{k}")) for k in range(1, n_draws + 1)]
    changed = ~reduce(lambda a, b: a & b, same)
    return (
        loans_with_terms(t)
        .join(by_date, "loan_id", "left")
        .join(by_id, "loan_id", "left")
        .select(*draw_sequence_columns(n_draws), changed.alias("order_changed"))
    )


def draw_amounts(wide: DataFrame, n_draws: int = N_DRAWS) -> DataFrame:
    """Original credit limit and the amounts of the first n_draws funded draws, per loan with terms."""
    return wide.select(
        "loan_id",
        F.col("original_credit_limit").alias("credit_limit"),
        *[F.col(f"amount{k}").alias(f"draw{k}_amount") for k in range(1, n_draws + 1)],
    )


def preview(df: DataFrame, key: str = "loan_id", n: int = 100) -> DataFrame:
    """A quick look at n rows: the n lowest keys, a global top-n that never sorts the whole table."""
    return df.orderBy(key).limit(n)


def numbered_funded_draws(draw_requests: DataFrame) -> DataFrame:
    """Every funded draw with draw_number, its rank by id within the loan (no cap)."""
    rows = funded(draw_requests).select("draw_request_id", "loan_id", "funding_date", "amount")
    return number_within_key(rows, "loan_id", ["draw_request_id"], "draw_number")


def funded_draws(draw_requests: DataFrame) -> DataFrame:
    return numbered_funded_draws(draw_requests).select(
        "draw_request_id", "loan_id", "draw_number", "funding_date", "amount"
    )


def first_funded_draw(draw_requests: DataFrame) -> DataFrame:
    """Per loan, its lowest-id funded draw with that request's date and amount."""
    return first_match(
        funded(draw_requests), "loan_id", "draw_request_id", ["draw_request_id", "funding_date", "amount"]
    )


def draw_pairs(numbered: DataFrame) -> DataFrame:
    """Each funded draw with the next funded draw of the same loan (next_* NULL for the last) and the gap."""
    paired = pair_with_next(numbered, "loan_id", "draw_number", ["draw_request_id", "funding_date"])
    return paired.withColumn("gap_days", date_diff(F.col("next_funding_date"), F.col("funding_date")))


def next_funded_draw(draw_requests: DataFrame) -> DataFrame:
    return draw_pairs(numbered_funded_draws(draw_requests)).select(
        "draw_request_id", "loan_id", "next_draw_request_id", "next_funding_date", "gap_days"
    )


def consecutive_gaps(draw_requests: DataFrame) -> DataFrame:
    """One row per loan and K with funded draws K and K+1: loan_id, from_draw_number, gap_days (NULL-able)."""
    return (
        draw_pairs(numbered_funded_draws(draw_requests))
        .where(F.col("next_draw_request_id").isNotNull())
        .select("loan_id", F.col("draw_number").alias("from_draw_number"), "gap_days")
    )


def draw_gap_days(draw_requests: DataFrame) -> DataFrame:
    return consecutive_gaps(draw_requests)


def draw_gap_summary(draw_requests: DataFrame) -> DataFrame:
    """Per loan with at least one dated gap: count, min, max and mean gap in days."""
    return (
        consecutive_gaps(draw_requests)
        .where(F.col("gap_days").isNotNull())
        .groupBy("loan_id")
        .agg(
            F.count(F.lit(1)).alias("gaps"),
            F.min("gap_days").alias("min_gap"),
            F.max("gap_days").alias("max_gap"),
            F.avg(F.col("gap_days").cast("double")).alias("mean_gap"),
        )
    )


def approx_quantiles(values: DataFrame, column: str, out: str, groups: list[str] | None = None) -> DataFrame:
    """Approximate quantiles at QUANTILES, one row per group and p; each value is an actual input value."""
    groups = groups or []
    qs = F.percentile_approx(F.col(column), QUANTILES, ACCURACY)
    probs = F.array(*[F.lit(p) for p in QUANTILES])
    zipped = F.arrays_zip(probs.alias("p"), qs.alias("v"))
    return (
        values.where(F.col(column).isNotNull())
        .groupBy(*groups)
        .agg(zipped.alias("_q"))
        .select(*groups, F.explode("_q").alias("_e"))
        .select(*groups, F.col("_e.p").cast("double").alias("p"), F.col("_e.v").alias(out))
    )


def approx_draw_gap_quantiles(draw_requests: DataFrame) -> DataFrame:
    gaps = consecutive_gaps(draw_requests)
    return approx_quantiles(gaps, "gap_days", "gap_days").select("p", F.col("gap_days").cast("int"))


def draw_id_range(draw_requests: DataFrame) -> DataFrame:
    return (
        funded(draw_requests)
        .groupBy("loan_id")
        .agg(
            F.min("draw_request_id").alias("min_draw_id"),
            F.max("draw_request_id").alias("max_draw_id"),
            F.count(F.lit(1)).alias("funded_draws"),
        )
    )


def draw_status_totals(draw_requests: DataFrame) -> DataFrame:
    """Per loan, count and amount of funded, pending and unknown-status requests side by side."""
    statuses = {
        "funded": F.col("pending") == F.lit(False),
        "pending": F.col("pending") == F.lit(True),
        "unknown": F.col("pending").isNull(),
    }
    aggs = []
    for name, cond in statuses.items():
        aggs += [
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{name}_count"),
            zero_if_null_total(F.sum(F.when(cond, F.col("amount")))).alias(f"{name}_amount"),
        ]
    return draw_requests.groupBy("loan_id").agg(*aggs)
