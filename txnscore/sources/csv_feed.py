"""Raw CSV export lines: header binding by name, typed rows, and rejected lines with a reason.

Input rows are (file_name, line_no, line): one row per line of an export
file. Cleaning and validation rules:

* a line loses a leading byte-order mark, a trailing carriage return and
  outer white space; a line then empty is blank and skipped;
* fields split on commas, are trimmed and lose one pair of enclosing double
  quotes;
* line 1 is the header when its fields are exactly the 31 card-layout column
  names in some order (case-sensitive); data fields bind by header position,
  so column order in a file never matters;
* a non-blank line is rejected with the first reason that applies:
  ``no_header`` (the file has no header), ``repeated_header``, ``field_count``
  (not 31 fields), ``bad_value`` (a non-empty field that is not a decimal
  number) or ``bad_class`` (a non-empty Class other than 0 or 1).

Everything is built from Spark's string and array functions, so it runs
inside generated code. Each file's header is found once and joined to the
file's lines on file_name.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscore.functions.columns import LABEL, CARD_COLUMNS
from txnscore.operators.joins import join_small
from txnscore.sources.workspace import ensure_checkpoint_dir

# A decimal number with optional sign, decimal point and exponent.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{NUMBER}$"
# A whole line whose every field is empty or a decimal number.
NUMERIC_LINE_PATTERN = f"^({NUMBER})?(,({NUMBER})?)*$"
# One pair of double quotes enclosing a whole field.
QUOTED_FIELD = r'(^|,)"([^,]*)"(?=,|$)'
SPACE_AROUND_COMMA = r"\s*,\s*"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
OUTER_SPACE = r"^\s+|\s+$"
BYTE_ORDER_MARK = "\ufeff"

DECLARED_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in CARD_COLUMNS[:-1]] + [T.StructField(LABEL, T.IntegerType())])


def clean_line(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    c = F.regexp_replace(c, f"^{BYTE_ORDER_MARK}", "")
    c = F.regexp_replace(c, r"\r$", "")
    return F.regexp_replace(c, OUTER_SPACE, "")


def normalise_fields(clean: Column) -> Column:
    """The cleaned line with every field trimmed and stripped of one pair of enclosing double quotes.

    Done on the whole line with two regular expressions rather than per field
    with a lambda, so the expression stays inside generated code.
    """
    trimmed = F.regexp_replace(clean, SPACE_AROUND_COMMA, ",")
    return F.regexp_replace(trimmed, QUOTED_FIELD, "$1$2")


def split_fields(clean: Column) -> Column:
    """Comma-split fields, trimmed, each losing one pair of enclosing double quotes."""
    return F.split(normalise_fields(clean), ",", -1)


def with_fields(lines: DataFrame) -> DataFrame:
    clean = clean_line("line")
    return (lines.withColumn("_clean", clean)
            .withColumn("_norm", normalise_fields(F.col("_clean")))
            .withColumn("fields", F.split(F.col("_norm"), ",", -1))
            .withColumn("blank", F.col("_clean") == ""))


def file_headers(lines: DataFrame, names: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """One row per file: whether line 1 is a header, its fields, order, BOM, and each name's position.

    ``positions`` holds, for each layout name in order, its 1-based place in
    the header. The fields expression is referenced only a few times, so the
    optimizer never copies the string-splitting work into dozens of outputs.
    """
    first = with_fields(lines.where(F.col("line_no") == 1))
    expected = F.array(*[F.lit(n) for n in sorted(names)])
    wanted = F.array(*[F.lit(n) for n in names])
    fields = F.col("fields")
    is_header = (~F.col("blank")) & (F.size(fields) == len(names)) & (F.sort_array(fields) == expected)
    marked = first.select("file_name", "line", fields.alias("fields"), is_header.alias("has_header"))
    return marked.select(
        "file_name", "has_header",
        F.when(F.col("has_header"), F.col("fields")).alias("header_fields"),
        (F.col("has_header") & (F.col("fields") == wanted)).alias("standard_order"),
        F.col("line").startswith(BYTE_ORDER_MARK).alias("has_bom"),
        F.when(F.col("has_header"),
               F.transform(wanted, lambda n: F.array_position(F.col("fields"), n).cast("int"))).alias("positions"))


def _field(i: int) -> Column:
    return F.element_at(F.col("fields"), F.element_at(F.col("positions"), i + 1))


def classify_lines(lines: DataFrame, names: Sequence[str] = CARD_COLUMNS, label: str = LABEL) -> DataFrame:
    """Every line with its outcome: blank, header, accepted or rejected (with reason) and typed values.

    The reason and outcome are computed once per line in their own projection;
    the 31 typed columns then refer to the outcome column instead of repeating
    its expression.
    """
    headers = file_headers(lines, names)
    f = join_small(with_fields(lines), headers, ["file_name"], "left")
    has_header = F.coalesce(F.col("has_header"), F.lit(False))
    is_header_line = has_header & (F.col("line_no") == 1)
    label_pos = list(names).index(label)
    cls = _field(label_pos)
    bad_value = ~F.col("_norm").rlike(NUMERIC_LINE_PATTERN)
    bad_class = (cls != "") & ~F.coalesce(cls.try_cast("double").isin(0.0, 1.0), F.lit(False))
    reason = (F.when(~has_header, F.lit("no_header"))
              .when(F.col("fields") == F.col("header_fields"), F.lit("repeated_header"))
              .when(F.size("fields") != len(names), F.lit("field_count"))
              .when(bad_value, F.lit("bad_value"))
              .when(bad_class, F.lit("bad_class")))
    staged = f.select("file_name", "line_no", "line", "fields", "positions", "blank", "_norm",
                      has_header.alias("has_header"), is_header_line.alias("_header_line"),
                      reason.alias("_reason"),
                      F.coalesce("standard_order", F.lit(False)).alias("standard_order"),
                      F.coalesce("has_bom", F.lit(False)).alias("has_bom"))
    outcome = (F.when(F.col("blank"), F.lit("blank"))
               .when(F.col("_header_line"), F.lit("header"))
               .when(F.col("_reason").isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("accepted")))
    staged = staged.withColumn("outcome", outcome)
    accepted = F.col("outcome") == "accepted"
    typed = []
    for i, n in enumerate(names):
        v = _field(i)
        val = F.when(v == "", F.lit(None)).otherwise(v.try_cast("double"))
        val = val.cast("int") if n == label else val
        typed.append(F.when(accepted, val).alias(n))
    return staged.select(
        "file_name", "line_no", "line", "outcome",
        F.when(F.col("outcome") == "rejected", F.col("_reason")).alias("reason"),
        *typed, "has_header", "standard_order", "has_bom")


def typed_rows(classified: DataFrame, names: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Accepted lines as typed rows (file_name, line_no, declared columns)."""
    return (classified.where(F.col("outcome") == "accepted")
            .select("file_name", "line_no", *[F.col(n).cast(DECLARED_SCHEMA[n].dataType) for n in names]))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with reason and original text."""
    return classified.where(F.col("outcome") == "rejected").select("file_name", "line_no", "reason", "line")


def file_inventory(classified: DataFrame) -> DataFrame:
    """Per file: lines, blank, accepted and rejected lines, header presence and order, BOM."""
    o = F.col("outcome")
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(o == "blank", 1)).alias("n_blank"),
                 F.count(F.when(o == "accepted", 1)).alias("n_accepted"),
                 F.count(F.when(o == "rejected", 1)).alias("n_rejected"),
                 F.max("has_header").alias("has_header"),
                 F.max("standard_order").alias("standard_order"),
                 F.max("has_bom").alias("has_bom")))


def inferred_types(lines: DataFrame, names: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """Per file with a header and per header column: the type header-based inference assigns.

    Values are the non-empty fields of data lines with exactly 31 fields
    (lines equal to the header skipped): int when all are integers within 32
    bits, bigint within 64 bits, double when all are decimal numbers, else
    string (also when there are no values).
    """
    headers = file_headers(lines, names).where(F.col("has_header")).cache()
    f = with_fields(lines.where(F.col("line_no") != 1)).where(~F.col("blank") & (F.size("fields") == len(names)))
    f = join_small(f, headers.select("file_name", "header_fields"), ["file_name"])
    f = f.where(F.col("fields") != F.col("header_fields"))
    vals = (f.select("file_name", "header_fields", F.posexplode("fields").alias("pos", "v"))
            .where(F.col("v") != "")
            .select("file_name", F.element_at("header_fields", F.col("pos") + 1).alias("column_name"), "v"))
    v = F.col("v")
    stats = (vals.groupBy("file_name", "column_name")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count(F.when(~v.rlike(INTEGER_PATTERN) | v.try_cast("int").isNull(), 1)).alias("not_int"),
                  F.count(F.when(~v.rlike(INTEGER_PATTERN) | v.try_cast("bigint").isNull(), 1)).alias("not_long"),
                  F.count(F.when(~v.rlike(NUMBER_PATTERN), 1)).alias("not_num")))
    cols = headers.select("file_name", F.posexplode("header_fields").alias("p", "column_name"))
    j = cols.join(stats, ["file_name", "column_name"], "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    t = (F.when(n == 0, F.lit("string"))
         .when(F.col("not_int") == 0, F.lit("int"))
         .when(F.col("not_long") == 0, F.lit("bigint"))
         .when(F.col("not_num") == 0, F.lit("double"))
         .otherwise(F.lit("string")))
    return j.select("file_name", "column_name", (F.col("p") + 1).cast("int").alias("position"),
                    t.alias("inferred_type"))


def _inferred(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """String columns cast to the narrowest of int, bigint and double that holds all their values."""
    def all_values(name: str, test: Column) -> Column:
        return F.coalesce(F.min(F.when(F.col(f"`{name}`").isNotNull(), test)), F.lit(False))

    kinds = []
    for n in names:
        v = F.col(f"`{n}`")
        whole = v.rlike(INTEGER_PATTERN)
        fits = {"int": whole & v.try_cast("int").isNotNull(), "bigint": whole & v.try_cast("bigint").isNotNull(),
                "double": v.rlike(NUMBER_PATTERN)}
        kind = F.lit("string")
        for name, test in reversed(fits.items()):
            kind = F.when(all_values(n, test), name).otherwise(kind)
        kinds.append(kind)
    found = rows.agg(F.array(*kinds).alias("kinds")).first()["kinds"]
    return rows.select(*[F.col(f"`{n}`").cast(kind).alias(n) for n, kind in zip(names, found, strict=True)])


def read_csv_files(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
                   names: Sequence[str] = CARD_COLUMNS) -> DataFrame:
    """CSV files with a header each: inferred types, or a declared schema checked against the headers.

    Without a schema every file's fields bind to the names of its own header,
    in whatever order it has them, and a column's type fits the values of all files. The header is
    the line with the most of the names, and more than half of them. Its other columns go. A
    column that it lacks is NULL in that file's rows, and a warning names both. A file without a header
    cannot be bound: its rows are left out and a warning names such files.

    With a declared schema ``enforceSchema=False`` makes Spark check each
    file's header against the schema's names instead of binding silently by
    position, and ``FAILFAST`` stops on a malformed line.
    """
    if schema is not None:
        reader = spark.read.option("header", True).schema(schema)
        df = reader.option("enforceSchema", False).option("mode", "FAILFAST").csv(paths)
        return df.select(*[F.col(f"`{n}`") for n in names])
    ensure_checkpoint_dir(spark)
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    rows = with_fields(lines).where(~F.col("blank")).select("file_name", "fields")
    wanted = F.array(*[F.lit(n) for n in names])
    n_known = F.size(F.array_intersect("fields", wanted))
    is_header = n_known * 2 > len(names)
    best = F.max(F.when(is_header, F.struct(n_known.alias("n"), "fields")))
    files = (rows.groupBy("file_name").agg(best.alias("best"))
             .select("file_name", F.col("best.fields").alias("header"), F.array_except(wanted, "best.fields").alias("missing")).checkpoint())
    headless = [r["file_name"] for r in files.where("header is null").select("file_name").limit(5).collect()]
    if headless:
        warnings.warn(f"files without a header are left out, such as {', '.join(headless)}", stacklevel=2)
    for r in files.where("size(missing) > 0").limit(5).collect():
        warnings.warn(f"{r['file_name']} has no column {', '.join(r['missing'])}", stacklevel=2)
    position = F.transform(wanted, lambda n: F.array_position("header", n).cast("int"))  # 0 for a missing one
    layouts = files.where("header is not null").select("file_name", position.alias("positions"))
    bound = join_small(rows.where(~is_header), layouts, ["file_name"])
    return _inferred(bound.select(*[F.nullif(F.get("fields", F.get("positions", F.lit(i)) - 1), F.lit("")).alias(n)
                                    for i, n in enumerate(names)]), names)
