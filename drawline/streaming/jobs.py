"""Streaming jobs: ledger balances, daily principal movement, draw sequences and first defaults, kept current as
source rows arrive.

Each job reads one lending table as a file stream (new Parquet files in a folder) and joins the other tables as
static DataFrames. Progress and aggregation state live in the checkpoint folder, so a stopped job restarts where it
left off without losing or double-counting rows. After every micro-batch the changed rows are merged by key into
the output table (``sinks.upsert_by_key``).

* Sums (balances, daily deltas) are stored per batch and added up on reading (``current_totals``). A replayed batch
  replaces its own sums, late rows count like any others, and each batch reads only the activities in its range of ids.
  Batches are numbered by the checkpoint, so an output folder belongs to one checkpoint: start both anew together.
* First default is the streaming minimum of (installment id, due date, default flag) over flagged installments.
* The draw sequence appends each batch's six lowest funded ids per loan and picks the lowest six on reading. The
  per-loan limit runs before the shuffle, so a hot credit line costs six rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from drawline.operators import draws
from drawline.operators.joins import lookup
from drawline.operators.ledger import LEDGER, PRODUCT_ID, entry_account_lookup
from drawline.plans.incremental import activities_of
from drawline.sources.tables import SCHEMAS, TOTAL, LendingTables
from drawline.streaming.sinks import read_table, upsert_by_key

BATCH = "_batch"


def file_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of new Parquet files of one lending table in a folder, with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ledger_stream_lines(entries: DataFrame, t: LendingTables) -> DataFrame:
    """A batch of entries joined to the other ledger tables, with the signed principal delta.

    Loans are joined after the sums, so that a busy loan's entries are added up before they meet it.
    """
    ledgers = t.ledgers.where(F.col("ledger") == F.lit(LEDGER))
    activities = activities_of(t.activities, entries).join(lookup(t.activity_types), "activity_type_id", "inner").select(
        "activity_id", F.col("source_id").alias("loan_id"), "accounting_date"
    )
    sign = F.col("debit_principal").cast("int") - F.col("credit_principal").cast("int")
    return (
        entries.join(lookup(ledgers), "ledger_id", "inner")
        .join(entry_account_lookup(t), "entry_type_id", "inner")
        .join(activities, "activity_id", "inner")
        .withColumn("delta", (F.coalesce(F.col("amount"), F.lit(0)).cast(TOTAL) * sign).cast(TOTAL))
    )


def _of_product(sums: DataFrame, t: LendingTables) -> DataFrame:
    """The sums of loans of the revolving product."""
    return sums.join(t.loans.where(F.col("product_id") == F.lit(PRODUCT_ID)).select("loan_id"), "loan_id", "inner")


def _start(df: DataFrame, output: str, checkpoint: str, keys: list[str], mode: str, available_now: bool):
    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_by_key(batch, output, keys)

    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(merge)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _start_sums(
    entries: DataFrame, t: LendingTables, output: str, checkpoint: str, keys: list[str], sums: list[Column], available_now: bool
) -> StreamingQuery:
    """Store the sums of each batch of entries per key, where no key is null."""

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = ledger_stream_lines(batch, t).dropna(subset=keys)
        found = _of_product(lines.groupBy(*keys).agg(*sums), t)
        upsert_by_key(found.withColumn(BATCH, F.lit(batch_id).cast("long")), output, [BATCH, *keys])

    writer = entries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(add)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_totals(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The totals per key of all batches that a balance or daily movement stream has stored."""
    stored = read_table(spark, output).drop(BATCH)
    sums = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns if c not in keys]
    return stored.groupBy(*keys).agg(*sums)


def ledger_balance_stream(
    spark: SparkSession, t: LendingTables, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per-loan principal outstanding and ledger row count, kept current as entries arrive; see ``current_totals``."""
    entries = file_stream(spark, source, "entries", max_files_per_trigger)
    sums = [F.sum("delta").cast(TOTAL).alias("principal"), F.count(F.lit(1)).alias("ledger_rows")]
    return _start_sums(entries, t, output, checkpoint, ["loan_id"], sums, available_now)


def daily_principal_delta_stream(
    spark: SparkSession, t: LendingTables, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per loan and posting day, the net principal movement, kept current as entries arrive; see ``current_totals``."""
    entries = file_stream(spark, source, "entries", max_files_per_trigger)
    sums = [F.sum("delta").cast(TOTAL).alias("delta")]
    return _start_sums(entries, t, output, checkpoint, ["loan_id", "accounting_date"], sums, available_now)


def first_default_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Per loan seen, the due date and default flag of its lowest-id installment flagged by the lagged indicator."""
    rows = file_stream(spark, source, "installments", max_files_per_trigger)
    flagged = F.when(
        F.col("lagged_current_default") == F.lit(True),
        F.struct(
            F.col("installment_id").alias("id"),
            F.col("installment_due_date").alias("due"),
            F.col("current_default").alias("cd"),
        ),
    )
    agg = rows.groupBy("loan_id").agg(F.min(flagged).alias("_d")).select(
        "loan_id", F.col("_d.due").alias("default_date"), F.col("_d.cd").alias("current_default")
    )
    return _start(agg, output, checkpoint, ["loan_id"], "update", available_now)


def _merge_first_draws(batch: DataFrame, output: str, n_draws: int) -> None:
    """Append the first n_draws funded draws that a batch has of each loan; readers pick the first of all batches."""
    incoming = draws.funded(batch).select("loan_id", "draw_request_id", "funding_date")
    w = Window.partitionBy("loan_id").orderBy("draw_request_id")
    top = (
        incoming.dropDuplicates(["draw_request_id"])
        .withColumn("n", F.row_number().over(w))
        .where(F.col("n") <= n_draws)
        .drop("n")
    )
    upsert_by_key(top, output, ["draw_request_id"])


def draw_sequence_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, n_draws: int = draws.N_DRAWS,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep each loan's first n_draws funded draws current as draw requests arrive, in any id order."""
    stream = file_stream(spark, source, "draw_requests", max_files_per_trigger)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, _: _merge_first_draws(batch, output, n_draws))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_draw_sequence(spark: SparkSession, t: LendingTables, output: str, n_draws: int = draws.N_DRAWS):
    """The draw sequence table from the stored first draws: one row per loan with terms."""
    stored = read_table(spark, output)
    w = Window.partitionBy("loan_id").orderBy("draw_request_id")
    first = stored.withColumn("n", F.row_number().over(w)).where(F.col("n") <= n_draws).withColumn("amount", F.lit(None).cast("decimal(18,2)"))
    wide = draws.loans_with_terms(t).join(draws.widen_draws(first, n_draws), "loan_id", "left")
    return draws.draw_sequence(wide, n_draws)
