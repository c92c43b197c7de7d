"""Landed CSV point files: read them, parse their lines, classify every line.

Files land as text: ``point_files`` lists them and ``point_lines`` holds one
row per physical line. Each file is parsed with the columns its own header
declares. Every step is a column expression over the lines joined to their
file's header row, so a file of 20,000 lines is parsed by whatever tasks hold
its lines; nothing is gathered per file.

Line classes:

* ``header``: line 1;
* ``skipped``: blank lines, lines starting with ``#`` and repeated headers;
* ``accepted``: as many fields as the header, finite decimal numbers in the
  numeric columns and a non-empty label;
* ``rejected``: everything else, with a reason, for the quarantine table.

For real files on storage, :func:`csv_scan` is Spark's CSV reader with
padded fields trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrum.functions.columns import finite, trim_ws

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What a header-aware reader takes for a double: a decimal number, NaN or Infinity, optionally signed.
DOUBLE_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"

NUMERIC_COLUMNS = ("a", "b", "c")
LABEL_COLUMN = "LABEL"


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files with a header, trimming the padding around fields.

    Without ``schema`` the column types are inferred, which costs an extra
    pass over the files; pass a schema for large inputs.
    """
    reader = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", True)
              .option("ignoreTrailingWhiteSpace", True))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def strip_cr(c: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"\r\z", "")


def fields(c: str | Column) -> Column:
    """Comma-separated fields, each trimmed of white space."""
    return F.transform(F.split(c, ",", -1), lambda x: trim_ws(x))


def headers(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file with lines: dims, header field names and the header without spaces."""
    first = lines.where(F.col("line_no") == 1).select("file_id", strip_cr("line").alias("_h"))
    return (files.select("file_id", "dims").join(first, "file_id")
            .select("file_id", "dims", fields("_h").alias("names"),
                    F.regexp_replace("_h", " ", "").alias("header_norm")))


def _field(name: str) -> Column:
    pos = F.array_position("names", name)
    return F.when(pos > 0, F.try_element_at("fields", pos.cast("int")))


def classify(lines: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Every line with its class, parsed values and, for rejected lines, a reason."""
    joined = lines.join(header_rows, "file_id")
    text = strip_cr("line")
    base = joined.select("file_id", "line_no", "dims", "names", "header_norm", text.alias("text"),
                         fields(text).alias("fields"))
    is_header = F.col("line_no") == 1
    skipped = ((F.length(trim_ws("text")) == 0) | F.col("text").startswith("#")
               | (F.regexp_replace("text", " ", "") == F.col("header_norm")))
    numeric = [c for c in NUMERIC_COLUMNS]
    present = {c: _field(c) for c in numeric}
    needed_c = F.col("dims") == 3
    count_ok = F.size("fields") == F.size("names")

    def number_ok(c: str) -> Column:
        v = present[c]
        return v.isNotNull() & v.rlike(DECIMAL_PATTERN) & finite(v.try_cast("double"))

    numbers_ok = number_ok("a") & number_ok("b") & (~needed_c | number_ok("c"))
    label = _field(LABEL_COLUMN)
    label_ok = label.isNotNull() & (F.length(label) > 0)
    cls = (F.when(is_header, "header").when(skipped, "skipped")
           .when(count_ok & numbers_ok & label_ok, "accepted").otherwise("rejected"))
    reason = (F.when(~count_ok, "field_count").when(~numbers_ok, "bad_number")
              .when(~label_ok, "empty_label"))
    return base.select(
        "file_id", "line_no", "dims", "text", cls.alias("class"),
        F.when(cls == "rejected", reason).alias("reason"),
        present["a"].try_cast("double").alias("a"), present["b"].try_cast("double").alias("b"),
        F.when(needed_c, present["c"].try_cast("double")).alias("c"), label.alias("label"))


def accepted_points(classified: DataFrame) -> DataFrame:
    """The typed points table: accepted data lines."""
    return classified.where(F.col("class") == "accepted").select(
        "file_id", F.col("line_no").cast("int"), "a", "b", "c", "label")


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected lines with their file, line number, text and reason."""
    return classified.where(F.col("class") == "rejected").select(
        "file_id", F.col("line_no").cast("int"), F.col("text").alias("line"), "reason")


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and header field: DOUBLE when every non-empty value is a number, NaN or Infinity."""
    text = strip_cr("line")
    head = lines.where(F.col("line_no") == 1).select(
        "file_id", F.posexplode(fields(text)).alias("_p", "name"))
    data = (lines.where(F.col("line_no") > 1)
            .select("file_id", text.alias("text"))
            .where((F.length(trim_ws("text")) > 0) & ~F.col("text").startswith("#"))
            .select("file_id", F.posexplode(fields("text")).alias("_p", "v"))
            .where(F.length("v") > 0)
            .groupBy("file_id", "_p").agg(
                F.count(F.lit(1)).alias("_n"),
                F.sum((~F.col("v").rlike(DOUBLE_PATTERN)).cast("long")).alias("_bad")))
    out = head.join(data, ["file_id", "_p"], "left")
    typ = F.when((F.col("_n") > 0) & (F.col("_bad") == 0), "DOUBLE").otherwise("STRING")
    return out.select("file_id", (F.col("_p") + 1).cast("int").alias("pos"), "name", typ.alias("type"))


def unloadable(files: DataFrame, types: DataFrame) -> DataFrame:
    """Files with lines whose needed columns are missing or not numeric: file_id, missing, not_numeric."""
    per = types.groupBy("file_id").agg(
        F.collect_set("name").alias("_names"),
        F.collect_set(F.when(F.col("type") != "DOUBLE", F.col("name"))).alias("_text"))
    features = F.when(F.col("dims") == 3, F.array(*map(F.lit, NUMERIC_COLUMNS))).otherwise(
        F.array(*map(F.lit, NUMERIC_COLUMNS[:2])))
    return (files.select("file_id", "dims").join(per, "file_id")
            .select("file_id", F.array_except(F.array_append(features, F.lit(LABEL_COLUMN)), "_names").alias("missing"),
                    F.array_intersect(features, "_text").alias("not_numeric"))
            .where((F.size("missing") > 0) | (F.size("not_numeric") > 0)))


def typed_rows(lines: DataFrame, header_rows: DataFrame) -> DataFrame:
    """Data lines with their values by header name; empty and missing fields are null."""
    text = strip_cr("line")
    data = (lines.where(F.col("line_no") > 1).where((F.length(trim_ws(text)) > 0) & ~text.startswith("#"))
            .join(header_rows, "file_id").select("file_id", "line_no", "dims", "names", fields(text).alias("fields")))
    a, b, c = (_field(name).try_cast("double") for name in NUMERIC_COLUMNS)
    return data.select("file_id", F.col("line_no").cast("int").alias("line_no"), a.alias("a"), b.alias("b"),
                       F.when(F.col("dims") == 3, c).alias("c"), F.nullif(_field(LABEL_COLUMN), F.lit("")).alias("label"))


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two independent order-free 64-bit hash sums of (line_no, line)."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no")).cast("decimal(38,0)")
    return lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), F.sum(h1).alias("h1"),
                                        F.sum(h2).alias("h2"))
