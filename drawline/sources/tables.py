"""The ten lending tables: declared schemas and typed readers.

Each table is one Parquet dataset under a root folder (``{root}/{name}.parquet``). Reading selects and casts to the
declared schema, so a later column added upstream or a wider integer type does not leak into the results, and the
Parquet scan reads only the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "loans": _schema(
        ("loan_id", T.LongType()),
        ("account_id", T.LongType()),
        ("loan_number", T.StringType()),
        ("product_id", T.IntegerType()),
    ),
    "loan_terms": _schema(
        ("loan_id", T.LongType()),
        ("original_credit_limit", MONEY),
        ("repayment_frequency", T.StringType()),
    ),
    "draw_requests": _schema(
        ("draw_request_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("funding_date", T.DateType()),
        ("amount", MONEY),
        ("pending", T.BooleanType()),
    ),
    "installments": _schema(
        ("installment_id", T.LongType()),
        ("loan_id", T.LongType()),
        ("installment_due_date", T.DateType()),
        ("current_default", T.BooleanType()),
        ("lagged_current_default", T.BooleanType()),
    ),
    "activities": _schema(
        ("activity_id", T.LongType()),
        ("source_id", T.LongType()),
        ("activity_type_id", T.IntegerType()),
        ("accounting_date", T.DateType()),
        ("effective_date", T.DateType()),
        ("cancels_activity_id", T.LongType()),
    ),
    "entries": _schema(
        ("entry_id", T.LongType()),
        ("activity_id", T.LongType()),
        ("entry_type_id", T.IntegerType()),
        ("ledger_id", T.IntegerType()),
        ("amount", MONEY),
    ),
    "activity_types": _schema(("activity_type_id", T.IntegerType()), ("activity_type", T.StringType())),
    "entry_types": _schema(
        ("entry_type_id", T.IntegerType()),
        ("debit_account_id", T.IntegerType()),
        ("credit_account_id", T.IntegerType()),
    ),
    "accounts": _schema(("account_id", T.IntegerType()), ("account", T.StringType())),
    "ledgers": _schema(("ledger_id", T.IntegerType()), ("ledger", T.StringType())),
}

LENDING_TABLES = tuple(SCHEMAS)
LOOKUP_TABLES = ("activity_types", "entry_types", "accounts", "ledgers")


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project df onto the declared schema of table ``name``, casting each column."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lending table from ``{root}/{name}.parquet`` with its declared column types.

    The declared schema is given to the reader, so no file footers are read to infer it; the cast keeps the result
    on the declared types when a file stores a narrower one.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    return typed(spark.read.schema(SCHEMAS[name]).parquet(path), name)


class LendingTables:
    """The ten lending tables as lazy DataFrames, each read on first use.

    ``loan_terms`` and ``installments`` may hold exact repeated rows; ``terms`` and ``schedule`` are the
    deduplicated views that every result uses.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(SCHEMAS)
        if unknown:
            raise ValueError(f"not lending tables: {sorted(unknown)}")
        self._spark = spark
        self._root = root
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self._root is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = read_table(self.spark, self._root, name)
        return self._frames[name]

    @property
    def spark(self) -> SparkSession:
        if self._spark is not None:
            return self._spark
        return next(iter(self._frames.values())).sparkSession

    @property
    def terms(self) -> DataFrame:
        """loan_terms with repeated rows kept once (rows that share a loan_id are copies)."""
        return self.loan_terms.dropDuplicates(["loan_id"])

    @property
    def schedule(self) -> DataFrame:
        """installments with repeated rows kept once (rows that share an installment_id are copies)."""
        return self.installments.dropDuplicates(["installment_id"])

    def replace(self, **frames: DataFrame) -> "LendingTables":
        """A copy with some tables swapped, for example restricted to a set of loans."""
        current = {name: getattr(self, name) for name in LENDING_TABLES if name not in frames}
        current.update(frames)
        return LendingTables(self._spark, None, **current)


def load_lending_tables(spark: SparkSession, root: str) -> LendingTables:
    """The ten lending tables under one folder, each read when first used."""
    return LendingTables(spark, root)


def inline_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A small fixed table from literal rows, such as the account class map."""
    return spark.createDataFrame(rows, schema)
