"""Lines that repeat across documents, removed from all documents but one.

Only hashes of lines are shuffled. They are range-partitioned and sorted by hash, document and place, so a line's
occurrences stream by in order and its first one in each document stands for that document. The outcome is a bitmap
of kept lines per document, which is then applied to the text. All steps are DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawline.llm.rows import wrapped
from drawline.session import cut_lineage

WHITE = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space at its ends, with A-Z lower-cased and other letters as they are."""
    own = F.btrim(line, F.lit(WHITE))
    folded = F.translate(own, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(own) == F.length(own), F.lower(own)).otherwise(folded)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """One row (row, keep) per document of ``docs`` (doc_id, text) that loses lines.

    Lines whose key has at least ``min_chars`` characters and occurs in at least ``min_docs`` documents are kept only
    in the document with the largest doc_id of those. keep holds a bit for each line, 64 to a number from the lowest
    up; 1 means kept, and numbers that would only say so at the end are left out. row is a hash of id and text.
    """
    spark = docs.sparkSession
    lines = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.posexplode(_lines(F.col("text"))).alias("place", "line"))
    keyed = lines.select("row", "doc_id", "place", line_key(F.col("line")).alias("key")).where(F.length("key") >= min_chars)
    hashed = keyed.select("row", "doc_id", "place", F.xxhash64("key").alias("a"), F.xxhash64(F.lit(1), "key").alias("b"))
    hashed = cut_lineage(hashed, spark, "lines")

    ordered = hashed.repartitionByRange("a", "b", "doc_id", "row").sortWithinPartitions("a", "b", "doc_id", "row", "place")
    first = ordered.groupBy("a", "b", "doc_id", "row").agg(F.min("place").alias("place"))
    common = first.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max(F.struct("doc_id", "row"))["row"].alias("holder"))
    # As a written table, they meet the lines in a join whose partitions Spark can split where one line is everywhere.
    common = cut_lineage(common.where(F.col("docs") >= min_docs), spark, "common-lines")
    dropped = hashed.join(common, ["a", "b"]).where("row != holder")

    number = F.floor(F.col("place") / 64).cast("int")
    bits = dropped.groupBy("row", number.alias("number")).agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits"))
    words = F.map_from_entries(F.collect_list(F.struct("number", F.bitwise_not("bits"))))
    maps = bits.groupBy("row").agg(words.alias("words"), F.max("number").alias("last"))
    full = F.lit(-1).cast("bigint")
    return maps.select("row", F.transform(F.sequence(F.lit(0), "last"), lambda i: F.coalesce(F.try_element_at("words", i), full)).alias("keep"))


def _kept(keep: Column, place: Column) -> Column:
    number = F.floor(place / 64).cast("int")
    bit = F.get(keep, number).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), place % 64))
    return F.coalesce(bit != 0, F.lit(True))


def without_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with the repeated lines removed from text, and n_lines (before) and n_dropped.

    A null or empty text is one empty line and stays as it is. Documents without an id count as smaller than all
    others. Rows alike in doc_id and text are one document to the rule and are treated alike. Columns named n_lines or
    n_dropped are replaced. An empty table gives an empty result.
    """
    text = F.col("doc")["text"]
    joined = wrapped(docs).join(keep_bitmaps(docs, min_chars, min_docs), "row", "left")
    left = F.filter(_lines(text), lambda line, i: _kept(F.col("keep"), i))
    split = joined.withColumn("left", F.when(F.col("keep").isNotNull(), left))
    n_lines = F.size(_lines(text)).cast("bigint")
    kept = {"text": F.when(F.col("left").isNull(), text).otherwise(F.array_join("left", "\n"))}
    return split.select(
        *[kept.get(c, F.col("doc")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        n_lines.alias("n_lines"),
        F.when(F.col("left").isNull(), F.lit(0)).otherwise(n_lines - F.size("left")).cast("bigint").alias("n_dropped"),
    )
