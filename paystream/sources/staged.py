"""Staged payment files: JSON-array and JSON-lines parsing, casting to
landing types, and validation against the landing table's rules.

Each staged file is one row whose ``content`` is the whole file text, so
files are parsed in parallel, one task per batch of files; no file is ever
read on the driver. A JSON-array file cannot be split, which is why bulk
producers should prefer JSON lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paystream.functions.columns import iso_to_ntz, parse_amount, parse_double

# The 14 payment fields a producer writes, in landing-table order.
RECORD_FIELDS = [
    "event_id",
    "event_ts",
    "user_id",
    "merchant_id",
    "merchant_category",
    "amount",
    "currency",
    "country",
    "city",
    "lat",
    "lon",
    "payment_method",
    "status",
    "decline_reason",
]

# Every field is read as raw text first; casting happens afterwards so that
# a bad value makes one field NULL instead of losing the record.
RAW_RECORD = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])

RAW_COLUMNS = ["file_name", "file_format", "record_index", "corrupt"] + RECORD_FIELDS


def unique_files(staged: DataFrame) -> DataFrame:
    """One row per file_name: a file listed twice is read once (its first
    listing by staged_at)."""
    first = F.min_by(F.struct("file_format", "staged_at", "content"), F.col("staged_at"))
    return staged.groupBy("file_name").agg(first.alias("f")).select("file_name", "f.file_format", "f.staged_at", "f.content")


def whole_json(text: Column, schema: T.DataType) -> Column:
    """Parse text that is one JSON value of the given type and nothing else.

    The parser stops after the first value it can read. Inside brackets it has
    to go on to the end, so text after the value, or a second value, gives NULL.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return F.when(F.size(values) == 1, F.get(values, F.lit(0)))


def array_records(files: DataFrame) -> DataFrame:
    """Raw records of JSON-array files, one per element with its position.

    A file that does not parse as an array yields one row with a NULL
    record_index and ``corrupt`` set, so validation can report it; readers
    drop it.
    """
    parsed = files.where(F.col("file_format") == "json_array").select(
        "file_name", "file_format", whole_json(F.col("content"), T.ArrayType(RAW_RECORD)).alias("arr")
    )
    # One outer explode keeps the parse to one pass per file: a file that
    # does not parse gives a single row with no position, an empty array
    # gives such a row too and is dropped. Filtering on the parsed array
    # itself would be pushed below the parse and repeat it.
    exploded = parsed.select(
        "file_name",
        "file_format",
        F.col("arr").isNull().alias("_unparsed"),
        F.posexplode_outer("arr").alias("record_index", "r"),
    ).where(F.col("_unparsed") | F.col("record_index").isNotNull())
    return exploded.select(
        "file_name",
        "file_format",
        F.col("record_index").cast("bigint").alias("record_index"),
        (F.col("_unparsed") | F.col("r").isNull()).alias("corrupt"),
        *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS],
    )


def line_records(files: DataFrame) -> DataFrame:
    """Raw records of JSON-lines files, one per non-empty line.

    record_index is the line's position among non-empty lines. A line that
    is not a JSON object is kept with ``corrupt`` set; the file's other
    lines still count.
    """
    lines = F.filter(F.split(F.col("content"), r"\r?\n"), lambda x: F.trim(x) != F.lit(""))
    # Parse inside the exploded array so each line is parsed once: a filter
    # on the parsed fields cannot be pushed below the explode.
    lines = F.transform(lines, lambda x: F.struct(whole_json(x, RAW_RECORD).alias("r")))
    exploded = files.where(F.col("file_format") == "json_lines").select(
        "file_name", "file_format", F.posexplode(lines).alias("record_index", "p")
    )
    parsed = exploded.select("file_name", "file_format", "record_index", F.col("p.r").alias("r"))
    corrupt = F.col("r").isNull()
    return parsed.select(
        "file_name",
        "file_format",
        F.col("record_index").cast("bigint").alias("record_index"),
        corrupt.alias("corrupt"),
        *[F.col(f"r.{f}").alias(f) for f in RECORD_FIELDS],
    )


def raw_records(staged: DataFrame, formats: tuple[str, ...] = ("json_array", "json_lines")) -> DataFrame:
    """Raw records of all staged files of the given formats, each file once."""
    return parse_files(unique_files(staged), formats)


def parse_files(files: DataFrame, formats: tuple[str, ...] = ("json_array", "json_lines")) -> DataFrame:
    """Raw records of already de-duplicated files."""
    parts = []
    if "json_array" in formats:
        parts.append(array_records(files))
    if "json_lines" in formats:
        parts.append(line_records(files))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_columns() -> list[Column]:
    """Casts from raw text to landing types; an uncastable value is NULL."""
    casts = {
        "event_ts": iso_to_ntz(F.col("event_ts")),
        "amount": parse_amount(F.col("amount")),
        "lat": parse_double(F.col("lat")),
        "lon": parse_double(F.col("lon")),
    }
    return [casts.get(f, F.col(f)).alias(f) for f in RECORD_FIELDS]


def typed_records(raw: DataFrame) -> DataFrame:
    """Readable records cast to landing types, with their file_name."""
    return raw.where(~F.col("corrupt")).select("file_name", *typed_columns())


def _reason(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def refusal_reasons() -> Column:
    """Sorted distinct codes for everything the landing table would refuse.

    Missing means absent or JSON NULL; bad means present but not castable,
    or longer (in characters) than the column allows.
    """
    c = F.col
    codes = [
        _reason(c("event_id").isNull(), "missing_event_id"),
        _reason(c("event_ts").isNull(), "missing_event_ts"),
        _reason(c("event_ts").isNotNull() & iso_to_ntz(c("event_ts")).isNull(), "bad_event_ts"),
        _reason(c("user_id").isNull(), "missing_user_id"),
        _reason(c("merchant_id").isNull(), "missing_merchant_id"),
        _reason(c("amount").isNull(), "missing_amount"),
        _reason(c("amount").isNotNull() & parse_amount(c("amount")).isNull(), "bad_amount"),
        _reason(c("currency").isNull(), "missing_currency"),
        _reason(F.char_length(c("currency")) > 3, "bad_currency"),
        _reason(F.char_length(c("country")) > 2, "bad_country"),
    ]
    record = F.array_sort(F.array_compact(F.array(*codes)))
    return (
        F.when(c("corrupt") & c("record_index").isNull(), F.array(F.lit("corrupt_file")))
        .when(c("corrupt"), F.array(F.lit("corrupt_record")))
        .otherwise(record)
    )


def with_reasons(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reasons", refusal_reasons())


def refused_records(raw: DataFrame) -> DataFrame:
    """One row per refused record: file_name, record_index and reasons."""
    return with_reasons(raw).where(F.size("reasons") > 0).select("file_name", "record_index", "reasons")


def accepted_records(raw: DataFrame) -> DataFrame:
    """Records the landing table accepts, cast to landing types."""
    return with_reasons(raw).where(F.size("reasons") == 0).select("file_name", *typed_columns())


def file_load_report(staged: DataFrame) -> DataFrame:
    """Per file: records read, loaded and refused, and a load status."""
    files = unique_files(staged).select("file_name", "file_format")
    counted = (
        with_reasons(raw_records(staged))
        .groupBy("file_name")
        .agg(
            F.count_if(~F.col("corrupt")).alias("records_read"),
            F.count_if(F.size("reasons") == 0).alias("rows_loaded"),
            F.count_if((F.size("reasons") > 0) & F.col("record_index").isNotNull()).alias("rows_refused"),
            F.max(F.col("corrupt") & F.col("record_index").isNull()).alias("corrupt_file"),
        )
    )
    r = files.join(counted, "file_name", "left")
    read = F.coalesce(F.col("records_read"), F.lit(0)).cast("bigint")
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    refused = F.coalesce(F.col("rows_refused"), F.lit(0)).cast("bigint")
    failed = F.coalesce(F.col("corrupt_file"), F.lit(False)) | ((loaded == 0) & (refused > 0))
    status = F.when(failed, F.lit("load_failed")).when((loaded > 0) & (refused > 0), F.lit("partially_loaded")).otherwise(F.lit("loaded"))
    return r.select("file_name", "file_format", read.alias("records_read"), loaded.alias("rows_loaded"), refused.alias("rows_refused"), status.alias("status"))
