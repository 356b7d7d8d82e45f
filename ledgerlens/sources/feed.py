"""Parsing and validation of delivered sales CSV lines.

Input is one row per raw line: ``file_name``, ``line_no``, ``line``,
``received_at``. Each line is classified as skipped (blank or a header),
valid, or rejected with a reason, and valid lines are typed against the
declared header schema. Everything is column expressions, so a feed of any
size is parsed in parallel without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.schemas import MONEY_COLUMNS, SALES_CSV_COLUMNS, TRANSACTIONS

HEADER = ",".join(SALES_CSV_COLUMNS)
N_FIELDS = len(SALES_CSV_COLUMNS)

# A comma and the field after it, read forward: commas inside double quotes belong to it, and an unclosed quote runs to the end.
_FIELD = r'\G,((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
_DIGITS = r"^[0-9]+\z"
_MONEY_TEXT = r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"
# decimal(18,2) holds 16 digits before the point.
_MONEY_INT_DIGITS = 16

SKIPPED, VALID, REJECTED = "skipped", "valid", "rejected"


def _strip_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\uFEFF", ""), r"\r\z", "")


def _clean_field(raw: Column) -> Column:
    """Trim spaces, remove one surrounding pair of double quotes, trim again; '' is NULL."""
    unquoted = F.trim(F.regexp_replace(F.trim(raw), r'(?s)^"(.*)"\z', "$1"))
    return F.when(unquoted == "", F.lit(None).cast("string")).otherwise(unquoted)


def _money_ok(text: Column) -> Column:
    digits_before_point = F.length(F.regexp_replace(F.regexp_extract(text, r"^[+-]?([0-9]+)", 1), "^0+", ""))
    return text.rlike(_MONEY_TEXT) & (digits_before_point <= _MONEY_INT_DIGITS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status``, ``reason`` (rejects only) and typed sale columns.

    A line is valid when it has exactly 11 fields; transaction_id,
    product_id and unit_price are present; transaction_date is a real
    calendar time written 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS' or that with 1
    to 6 fractional digits; quantity, if present, is digits only; the money
    fields, if present, are optionally signed decimals with at most two
    places; and unit_price is not negative.
    """
    text = _strip_line(F.col("line"))
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    fields = {
        name: _clean_field(F.try_element_at(F.col("__parts"), F.lit(i + 1)))
        for i, name in enumerate(SALES_CSV_COLUMNS)
    }
    # The parse goes through a one-element inline, so each line is split
    # and cleaned once. Without it the optimizer pushes a later filter on
    # status down through the projections and repeats the regex split in
    # every check of that filter.
    staged = lines.select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        F.inline(F.array(F.struct(text.alias("__text"), parts.alias("__parts")))),
    ).select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        "__text",
        "__parts",
        F.inline(F.array(F.struct(*[expr.alias(f"__f_{name}") for name, expr in fields.items()]))),
    )

    def f(name: str) -> Column:
        return F.col(f"__f_{name}")

    date_text = f("transaction_date")
    typed_date = F.when(date_text.rlike(_DATE_TEXT), date_text.try_cast("timestamp_ntz"))
    qty = f("quantity")
    typed_qty = qty.try_cast("bigint")

    checks: list[tuple[Column, str]] = [
        (F.size("__parts") != N_FIELDS, "wrong number of fields"),
        (f("transaction_id").isNull(), "missing transaction_id"),
        (f("product_id").isNull(), "missing product_id"),
        (f("unit_price").isNull(), "missing unit_price"),
        (date_text.isNull(), "missing transaction_date"),
        (typed_date.isNull(), "transaction_date is not a valid time"),
        (qty.isNotNull() & ~qty.rlike(_DIGITS), "quantity is not a whole number"),
        (qty.isNotNull() & typed_qty.isNull(), "quantity out of range"),
    ]
    for name in MONEY_COLUMNS:
        checks.append((f(name).isNotNull() & ~_money_ok(f(name)), f"{name} is not an amount with at most two decimals"))
    checks.append((f("unit_price").try_cast("decimal(18,2)") < 0, "negative unit_price"))

    reason = None
    for failed, why in checks:
        reason = (F.when if reason is None else reason.when)(failed, F.lit(why))
    reason = reason.otherwise(F.lit(None).cast("string"))
    skipped = (F.col("__text") == "") | (F.col("__text") == HEADER)

    typed = {
        "transaction_id": f("transaction_id"),
        "customer_id": f("customer_id"),
        "transaction_date": typed_date,
        "product_id": f("product_id"),
        "quantity": typed_qty,
        **{name: f(name).try_cast("decimal(18,2)") for name in MONEY_COLUMNS},
        "category": f("category"),
    }
    return staged.select(
        "file_name",
        "line_no",
        "line",
        "received_at",
        F.when(skipped, F.lit(SKIPPED)).when(reason.isNull(), F.lit(VALID)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(skipped, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
        *[typed[c].cast(TRANSACTIONS[c].dataType).alias(c) for c in SALES_CSV_COLUMNS],
    )


INGESTED_COLUMNS = [*SALES_CSV_COLUMNS, "loaded_at", "file_name", "line_no"]


_PAYLOAD = [c for c in SALES_CSV_COLUMNS if c != "transaction_id"]


def first_line() -> Column:
    """Aggregate over the lines of one transaction ID: the line received first,
    then by file name and line number. It combines partial results, so an ID
    delivered many times never gathers its lines."""
    return F.min(F.struct("received_at", "file_name", "line_no", *_PAYLOAD))


def sales_of_first_lines(first: DataFrame) -> DataFrame:
    """Sale rows from ``transaction_id`` and its ``first_line`` in column ``first``."""
    return first.select(
        "transaction_id",
        *[F.col(f"first.{c}").alias(c) for c in _PAYLOAD],
        F.col("first.received_at").alias("loaded_at"),
        F.col("first.file_name").alias("file_name"),
        F.col("first.line_no").alias("line_no"),
    ).select(*INGESTED_COLUMNS)


def first_deliveries(classified: DataFrame) -> DataFrame:
    """One row per transaction ID among valid lines, with ``loaded_at`` = received_at."""
    valid = classified.where(F.col("status") == VALID)
    return sales_of_first_lines(valid.groupBy("transaction_id").agg(first_line().alias("first")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that are neither skipped nor valid, with the first rule they fail."""
    return classified.where(F.col("status") == REJECTED).select(
        "file_name", "line_no", "line", "received_at", "reason"
    )


def file_audit(classified: DataFrame, ingested: DataFrame) -> DataFrame:
    """Per delivered file: lines skipped, valid, rejected, and valid lines
    not used because the same transaction ID was taken from another line."""
    per_file = classified.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
        F.count_if(F.col("status") == VALID).alias("valid"),
        F.count_if(F.col("status") == REJECTED).alias("rejected"),
    )
    used = ingested.groupBy("file_name").agg(F.count(F.lit(1)).alias("__used"))
    return per_file.join(used, "file_name", "left").select(
        "file_name",
        "received_at",
        "lines",
        "skipped",
        "valid",
        "rejected",
        (F.col("valid") - F.coalesce(F.col("__used"), F.lit(0))).cast("bigint").alias("repeats"),
    )


def ingest_lines(lines: DataFrame) -> DataFrame:
    """Clean sale rows from raw lines: classify, then keep the first delivery per ID."""
    return first_deliveries(classify_lines(lines))
