"""Spreadsheet-style CSV feeds: read headed files back into cells, and export feeds.

Exports write money with a decimal comma and two places (``1234,50``) so that the
spreadsheet import rules read the same amount back.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.schemas import FEED_HEADERS


def cell_name(header: str) -> str:
    """Snake-case cell name of a header: 'AmountSpent' -> 'amount_spent', 'AdSet' -> 'ad_set'."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", header.strip()).lower()


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their place: (file, block, at, line). A large file is read
    in blocks by several tasks; ``at`` orders the lines of a block."""
    files = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    )
    return files.withColumn("line", F.when((F.col("block") == 0), F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line")))


def csv_records(lines: DataFrame) -> DataFrame:
    """Records of CSV files with their number in the file, the header being 1: (file,
    number, record).

    A line goes on with the record before it if an odd number of quotes comes before it in
    its file. Quotes and record starts are first added up per block. Blocks are then few
    enough to be put in order, which tells each block whether it begins inside quotes and
    how many records came before. Record starts depend on that, so both cases are counted."""
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    placed = lines.withColumn("quotes", quotes).withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    # Outside quotes an empty line is no record.
    placed = placed.withColumn("filled", (F.col("line") != "").cast("int"))
    blocks = placed.groupBy("file", "block").agg(
        (F.sum("quotes") % 2).alias("flips"),
        F.sum(F.when(F.col("odd") == 0, F.col("filled")).otherwise(0)).alias("starts_outside"),
        F.sum(F.when(F.col("odd") == 1, F.col("filled")).otherwise(0)).alias("starts_inside"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2)
    starts = F.when(F.col("inside") == 1, F.col("starts_inside")).otherwise(F.col("starts_outside"))
    blocks = blocks.withColumn("starts", starts).select("file", "block", "inside", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records_before"))
    known = placed.join(blocks, ["file", "block"]).withColumn("within", (F.col("odd") + F.col("inside")) % 2)
    begins = F.when(F.col("within") == 0, F.col("filled")).otherwise(0)
    numbered = known.withColumn("number", F.col("records_before") + F.sum(begins).over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
    kept = numbered.where((F.col("within") == 1) | (F.col("filled") == 1))
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "line")))
    return kept.groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("record"))


# One field with the comma before it: quoted with doubled quotes, or plain.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def csv_cells(record: Column) -> Column:
    """The fields of a record as text, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))
    plain = lambda f: F.replace(F.regexp_replace(f, r'(?s)^"(.*)"([^"]*)$', "$1$2"), F.lit('""'), F.lit('"'))
    return F.transform(fields, lambda f: F.when(f.startswith('"'), plain(f)).otherwise(f))


def read_csv_feed(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read headed UTF-8 CSV files of one feed into text cells: ``source_file``,
    ``line_no`` (the record's number; the header is 1) and one column per feed column.

    Each file's cells are bound by its own header, so files may differ in column order.
    Unknown columns and surplus cells are ignored; missing ones are blank. A byte-order mark
    is dropped, every kind of line end reads as a line feed, and empty lines do not count.
    Fields with commas, quotes or line breaks must be quoted. Large files are split."""
    records = csv_records(csv_lines(spark, path)).withColumn("cells", csv_cells(F.col("record")))
    names = records.where("number = 1").select("file", F.transform("cells", F.trim).alias("names"))
    # One short row per file; without a hint, so that very many files are joined in parts.
    bound = records.where("number > 1").join(names, "file")

    def cell(header: str) -> Column:
        place = F.array_position("names", F.lit(header)).cast("int")
        return F.when(place > 0, F.coalesce(F.get("cells", place - 1), F.lit(""))).otherwise("").alias(cell_name(header))

    return bound.select(F.col("file").alias("source_file"), F.col("number").cast("bigint").alias("line_no"), *map(cell, FEED_HEADERS[feed]))


def decimal_comma(amount: Column) -> Column:
    """An amount as text with exactly two decimals, ',' as decimal mark, no grouping."""
    return F.replace(F.round(amount, 2).cast("decimal(38,2)").cast("string"), F.lit("."), F.lit(","))


def export_feed(df: DataFrame, path: str, feed: str) -> None:
    """Append feed rows to ``path`` as headed UTF-8 CSV under the feed's column names.

    ``df`` holds the feed's snake-case columns (``date``, ``campaign``, ...). Fields
    with commas, quotes or line breaks are quoted, quotes doubled; white space is kept.
    """
    header = FEED_HEADERS[feed]
    money_cols = {"Spend", "AmountSpent", "CostPerResult"}
    cols = []
    for h in header:
        src = cell_name(h)
        c = F.col(src)
        cols.append((decimal_comma(c) if h in money_cols else c.cast("string")).alias(h))
    (
        df.select(*cols)
        .write.mode("append")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


# A cell text that cannot occur in the files, so that no cell is read as null.
_NO_NULL_TEXT = "\u0000"


def read_export_text(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read an export folder back as text, one string column per header; an empty
    cell is the empty string (exports hold no nulls)."""
    schema = ", ".join(f"`{h}` string" for h in FEED_HEADERS[feed])
    return (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", _NO_NULL_TEXT)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )
