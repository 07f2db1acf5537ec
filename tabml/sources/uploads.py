"""Landed CSV upload files, read as lines and turned into typed customer rows.

Files arrive with a header, in any column order, sometimes quoted, with a
byte-order mark or carriage returns, and with malformed lines. Reading them
line by line as a table keeps every step distributed: the header of each
file is one small row joined back to its lines, and a line becomes a row
only if it has the header's field count and its typed fields parse. The rest
is quarantined with a reason instead of being padded or silently dropped.

Field splitting follows the usual CSV rules: commas separate fields, a
double-quoted field may hold commas, a doubled quote inside it stands for
one quote, and the quotes are removed. Quotes that do not enclose a whole field
are ordinary text. Empty fields, quoted or not, are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import is_decimal_text, is_int_text
from tabml.operators.joins import lookup_join
from tabml.schema import CSV_COLUMNS, CSV_TYPES

# One field after a comma: a quoted field (doubled quotes inside) that ends there, or plain text.
# The possessive repetition keeps the matcher's stack flat however long the field is.
_FIELD = r',("(?:[^"]|"")*+"(?=,|$)|[^,]*)'
_BOM = "﻿"


def read_landing_folder(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every file under ``path`` as ``(file_name, line_no, line)``.

    Files are read line by line and split like any text input, so a large
    file is spread over many tasks. Line numbers are exact: within a split,
    lines keep their read order (a monotonically increasing id taken at the
    scan); a split's first line number is one plus the lines in the file's
    earlier splits, a prefix sum over one row per split.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    in_split = Window.partitionBy("file_name", "block").orderBy("seq")
    lines = raw.withColumn("pos", F.row_number().over(in_split))
    earlier = (Window.partitionBy("file_name").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    splits = (lines.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
              .select("file_name", "block",
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    return (lines.join(splits, ["file_name", "block"])
            .select("file_name", (F.col("offset") + F.col("pos")).cast("int").alias("line_no"),
                    "line"))


def split_fields(line: Column) -> Column:
    """Raw fields of a CSV line (quotes still on)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Remove enclosing quotes and undouble inner ones; empty becomes null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    text = F.when(quoted, inner).otherwise(field)
    return F.when(text == "", F.lit(None).cast("string")).otherwise(text)


def _position_column(column: str) -> str:
    return f"_pos_{column}"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Classify every line: header, blank, row or bad, with its raw fields and header.

    Output: ``file_name, line_no, line, kind ('header', 'blank', 'data'),
    header (array), raw (fields with quotes), n_fields, reason, _pos_<column>``
    where reason is null for a good data line and ``_pos_<column>`` is the
    1-based header position of each CSV column (0 when absent). Positions are
    computed once per file, on the header row, and joined to its lines.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    l = lines.select("file_name", "line_no", "line", text.alias("_text"))
    header = F.transform(split_fields(F.regexp_replace("_text", f"^{_BOM}", "")), unquote)
    headers = l.where(F.col("line_no") == 1).select("file_name", header.alias("header"))
    headers = headers.select("file_name", "header", *[
        F.array_position("header", F.lit(c)).cast("int").alias(_position_column(c))
        for c in CSV_COLUMNS])
    body = lookup_join(l.where(F.col("line_no") > 1), headers, ["file_name"], "left")
    blank = F.col("_text") == ""
    # The split is the costly step: a one-row generator evaluates it once per
    # line, where a plain projection would be inlined into every field lookup.
    once = F.inline(F.array(F.struct(
        F.when(blank, F.lit("blank")).otherwise(F.lit("data")).alias("kind"),
        F.when(~blank, split_fields(F.col("_text"))).alias("raw"))))
    body = body.select("file_name", "line_no", "line", "header",
                       *[_position_column(c) for c in CSV_COLUMNS], once)
    body = body.withColumn("n_fields", F.size("raw").cast("int"))
    typed_ok = F.lit(True)
    for c, t in CSV_TYPES.items():
        v = field_of(c)
        check = is_int_text(v) if t == "int" else is_decimal_text(v)
        typed_ok = typed_ok & (v.isNull() | check)
    reason = (F.when(F.col("kind") != "data", F.lit(None).cast("string"))
              .when(F.col("header").isNull() | (F.col("n_fields") != F.size("header")),
                    F.lit("field_count"))
              .when(~typed_ok, F.lit("bad_value")))
    header_rows = headers.select(
        "file_name", F.lit(1).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"),
        "header", *[_position_column(c) for c in CSV_COLUMNS], F.lit("header").alias("kind"),
        F.lit(None).cast("array<string>").alias("raw"), F.size("header").cast("int").alias("n_fields"),
        F.lit(None).cast("string").alias("reason"))
    return body.withColumn("reason", reason).unionByName(header_rows)


def field_of(column: str) -> Column:
    """Unquoted value of a named column in a parsed line, found by its header position."""
    pos = F.col(_position_column(column))
    return F.when(pos > 0, unquote(F.try_element_at(F.col("raw"), pos)))


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Good data lines as ``file_name, line_no`` and the 21 typed CSV columns."""
    good = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    cols = []
    for c in CSV_COLUMNS:
        v = field_of(c)
        t = CSV_TYPES.get(c, "string")
        cols.append((v.try_cast(t) if t != "string" else v).alias(c))
    return good.select("file_name", "line_no", *cols)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot become rows, with their reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "n_fields", "reason")


def inferred_types(parsed: DataFrame) -> DataFrame:
    """Per file and header column, the type inference would give over the good lines.

    'int' when every non-empty value is an integer in the 32-bit range, else
    'double' when every one is a decimal or scientific number, else 'string';
    a column without values is 'string'.
    """
    heads = parsed.where(F.col("kind") == "header").select(
        "file_name", F.posexplode("header").alias("position", "column_name"))
    good = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    vals = (good.select("file_name", F.posexplode("raw").alias("position", "raw_value"))
            .select("file_name", "position", unquote(F.col("raw_value")).alias("v"))
            .where(F.col("v").isNotNull()))
    stats = vals.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(is_int_text(F.col("v"))).alias("all_int"),
        F.bool_and(is_decimal_text(F.col("v"))).alias("all_dec"))
    j = heads.join(stats, ["file_name", "position"], "left")
    t = (F.when(F.coalesce(F.col("n"), F.lit(0)) == 0, F.lit("string"))
         .when(F.col("all_int"), F.lit("int"))
         .when(F.col("all_dec"), F.lit("double"))
         .otherwise(F.lit("string")))
    return j.select("file_name", "column_name", F.col("position").cast("int").alias("position"),
                    t.alias("inferred_type"))


def file_summary(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: line counts by kind and whether the header is the expected one."""
    expected = F.array_sort(F.array(*[F.lit(c) for c in CSV_COLUMNS]))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.when(F.col("kind") == "blank", 1)).alias("n_blank"),
        F.count(F.when((F.col("kind") == "data") & F.col("reason").isNull(), 1)).alias("n_rows"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_bad"),
        F.max(F.when(F.col("kind") == "header", F.col("header"))).alias("header"))
    n_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    j = n_lines.join(per_file, "file_name", "left")
    return j.select("file_name", "n_lines",
                    F.coalesce(F.size("header"), F.lit(0)).cast("int").alias("header_columns"),
                    F.coalesce((F.size("header") == len(CSV_COLUMNS))
                               & (F.array_sort("header") == expected), F.lit(False)).alias("header_ok"),
                    F.coalesce("n_blank", F.lit(0)).alias("n_blank"),
                    F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad"))


def ingest_uploads(spark: SparkSession, landing: str, rows_out: str, quarantine_out: str) -> None:
    """Read a landing folder, write typed rows and quarantined lines as Parquet tables."""
    lines = read_landing_folder(spark, landing)
    parsed = parse_lines(lines)
    typed_rows(parsed).write.mode("overwrite").parquet(rows_out)
    quarantine(parsed).write.mode("overwrite").parquet(quarantine_out)
