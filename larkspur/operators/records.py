"""Typing raw records: access-log lines, topic messages and station lines.

Each parser works on a DataFrame and returns typed columns.  Duplicated
deliveries are removed by their identity columns first, after projecting
only the columns the caller needs, so the deduplicating shuffle stays narrow
and gets a map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from larkspur.functions.numbers import decimal_or_null, digits_or_null
from larkspur.functions.text import field, has_fields, split_fields

LOG_KEY = ["source", "byte_offset"]
TOPIC_KEY = ["kafka_partition", "kafka_offset"]
STATION_KEY = ["station_file", "line_no"]
# A decimal number: optional minus, digits, optional fraction.
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def dedupe(df: DataFrame, key: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``; copies sharing a key are identical, so any copy is kept.

    Only ``key`` plus ``columns`` are carried (all columns when ``columns`` is
    None).  Because copies are identical the operation is a DISTINCT over the
    projected columns, which Spark aggregates partially before the shuffle.
    """
    cols = list(key) + [c for c in (columns if columns is not None else df.columns) if c not in key]
    return df.select(*cols).distinct()


# ---------------------------------------------------------------- access log

def access_addresses(access_log: DataFrame) -> DataFrame:
    """(source, byte_offset, ip): field 1 of each distinct '|'-split line with two or more fields."""
    line = F.col("line")
    addresses = access_log.where(has_fields(line, "|", 2)).select(*LOG_KEY, field(line, "|", 1).alias("ip"))
    # copies of a line share (source, byte_offset) and text, so deduplicate the narrow projection
    return addresses.distinct()


ACCESS_COLUMNS = ["ts", "ip", "request", "status", "bytes", "referrer", "agent"]

# The typed access record: line identity, then the seven fields of a log line.
ACCESS_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("byte_offset", LongType()),
    StructField("ts", TimestampType()),
    StructField("ip", StringType()),
    StructField("request", StringType()),
    StructField("status", IntegerType()),
    StructField("bytes", LongType()),
    StructField("referrer", StringType()),
    StructField("agent", StringType()),
])


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order and with its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_access_lines(access_log: DataFrame, on_error: str = "drop") -> tuple[DataFrame, DataFrame]:
    """Type access-log lines ``yyyyMMddHHmmss|ip|request|status|bytes|referrer|agent``.

    Returns (parsed, rejected).  A line parses when it has exactly 7 fields,
    a valid UTC timestamp and digit runs for status and bytes.  ``on_error``:
    'drop' keeps parsing lines only, 'null' keeps every line with NULL for
    fields that do not parse, 'fail' raises inside the job on the first bad
    line, 'all' returns every line typed with its text and ``reason`` (NULL
    when it parses), for writing parsed and rejected lines in one pass.
    ``rejected`` holds (source, byte_offset, line, reason).
    """
    if on_error not in ("drop", "null", "fail", "all"):
        raise ValueError("on_error must be 'drop', 'null' or 'fail'")
    lines = dedupe(access_log, LOG_KEY, ["line"])
    f = split_fields(F.col("line"), "|")
    n = F.size(f)
    ts_text = F.get(f, 0)
    # the text is UTC: parse it with an explicit offset so the session time zone does not matter
    ts = F.when(ts_text.rlike(r"^[0-9]{14}\z"),
                F.try_to_timestamp(F.concat(ts_text, F.lit("+0000")), F.lit("yyyyMMddHHmmssZ")))
    status = digits_or_null(F.get(f, 3), "int")
    nbytes = digits_or_null(F.get(f, 4), "bigint")
    reason = (
        F.when(n != 7, F.lit("field count"))
        .when(ts.isNull(), F.lit("timestamp"))
        .when(status.isNull(), F.lit("status"))
        .when(nbytes.isNull(), F.lit("bytes"))
    )
    typed = lines.select(
        *LOG_KEY,
        "line",
        reason.alias("_reason"),
        ts.cast("timestamp").alias("ts"),
        F.get(f, 1).alias("ip"),
        F.get(f, 2).alias("request"),
        status.alias("status"),
        nbytes.alias("bytes"),
        F.get(f, 5).alias("referrer"),
        F.get(f, 6).alias("agent"),
    )
    rejected = typed.where(F.col("_reason").isNotNull()).select(*LOG_KEY, "line", F.col("_reason").alias("reason"))
    out_cols = [*LOG_KEY, *ACCESS_COLUMNS]
    if on_error == "all":
        return typed.withColumnRenamed("_reason", "reason"), rejected
    if on_error == "drop":
        parsed = typed.where(F.col("_reason").isNull()).select(*out_cols)
    elif on_error == "null":
        parsed = typed.select(*out_cols)
    else:
        # a row filter is never pruned away, so any action over the result meets a bad line
        failure = F.when(
            F.col("_reason").isNotNull(),
            F.raise_error(F.concat(F.lit("unparsable access line: "), F.col("source"), F.lit("@"),
                                   F.col("byte_offset").cast("string"), F.lit(" "), F.col("_reason"))),
        )
        parsed = typed.where(failure.isNull()).select(*out_cols)
    return parsed, rejected


# ---------------------------------------------------------------- orders

def parse_orders(order_events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Kept order records: ``epoch_ms client_ip user sku amount`` split on single spaces.

    One row per distinct (kafka_partition, kafka_offset) with at least five
    fields and a plain decimal amount in field 4.  Columns: the record key,
    ``ip`` (field 1), ``sku`` (field 3), ``amount`` DECIMAL(18,2), plus ``extra``.

    Fields are typed in one projection (the split is shared), copies are
    removed by key, and only then are records without an amount dropped: a
    filter above the deduplication cannot be pushed back to the scan, where
    Spark would recompute the split for the filter.
    """
    typed = type_orders(order_events, extra)
    return collapse_copies(typed, "amount", F.max).where(F.col("amount").isNotNull())


def type_orders(order_events: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The columns of ``parse_orders`` for every delivered record; ``amount`` is NULL where it is malformed."""
    f = split_fields(F.col("msg_value"), " ")
    amount = F.when(F.size(f) >= 5, decimal_or_null(F.get(f, 4), 18, 2))
    return order_events.select(
        *TOPIC_KEY, *extra, F.get(f, 1).alias("ip"), F.get(f, 3).alias("sku"), amount.alias("amount")
    )


def collapse_copies(df: DataFrame, column: str, combine) -> DataFrame:
    """One row for identical copies: groups by all columns but ``column``, which has one value in a group.

    With a single aggregate of fixed width Spark hashes the rows; keeping the
    first of several text columns would sort them twice.  A filter on
    ``column`` stays above the grouping.
    """
    keys = [c for c in df.columns if c != column]
    return df.groupBy(*keys).agg(combine(column).alias(column)).select(*df.columns)


def order_addresses(order_events: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, ip): field 1 of distinct records with two or more fields."""
    value = F.col("msg_value")
    return order_events.where(has_fields(value, " ", 2)).select(*TOPIC_KEY, field(value, " ", 1).alias("ip")).distinct()


# ---------------------------------------------------------------- clicks

def click_fields(msg_value_col="msg_value"):
    """(site, browser, latency, valid) expressions for ``site browser latency_ms`` messages."""
    f = split_fields(F.col(msg_value_col), " ")
    latency = digits_or_null(F.get(f, 2), "int")
    valid = (F.size(f) == 3) & (F.get(f, 0) != "") & (F.get(f, 1) != "") & latency.isNotNull()
    return (
        F.when(valid, F.get(f, 0)).alias("site"),
        F.when(valid, F.get(f, 1)).alias("browser"),
        F.when(valid, latency).alias("latency"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )


def parse_clicks(click_events: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every distinct click record typed, malformed ones with NULL fields and valid = false.

    Typed in one projection, then deduplicated by key; callers filter on
    ``valid`` above the deduplication, where the filter stays.
    """
    cols = [*TOPIC_KEY, "ts", *click_fields()]
    if keep_raw:
        cols.append("msg_value")
    return collapse_copies(click_events.select(*cols), "valid", F.bool_or)


def valid_clicks(click_events: DataFrame) -> DataFrame:
    """Distinct valid click records: key, ts, site, browser, latency."""
    return parse_clicks(click_events).where("valid").drop("valid")


# ---------------------------------------------------------------- weather

def station_fields(line_col="line"):
    """Fields of a station line: trimmed and split on runs of spaces."""
    return F.split(F.trim(F.col(line_col)), " +", -1)


def type_station_lines(weather_lines: DataFrame) -> DataFrame:
    """Every distinct station line typed, with ``reason`` NULL for clean lines.

    Clean lines have 15 fields, integer fields 0-3, field 11 a decimal other
    than the missing marker 999.9, and field 13 other than the suspect flag 9.
    """
    lines = dedupe(weather_lines, STATION_KEY, ["line"])
    f = station_fields()
    amount_text = F.get(f, 11)
    rainfall = decimal_or_null(amount_text, 6, 1)
    ints = [F.when(F.get(f, i).rlike(r"^-?[0-9]+\z"), F.get(f, i).try_cast("int")) for i in range(4)]
    reason = (
        F.when(F.size(f) != 15, F.lit("field count"))
        .when(amount_text == "999.9", F.lit("missing amount"))
        .when(rainfall.isNull(), F.lit("bad amount"))
        .when(F.get(f, 13) == "9", F.lit("suspect flag"))
        .when(ints[0].isNull() | ints[1].isNull() | ints[2].isNull() | ints[3].isNull(), F.lit("bad date or station"))
    )
    return lines.select(
        *STATION_KEY,
        "line",
        reason.alias("reason"),
        ints[0].alias("station"),
        ints[1].alias("year"),
        ints[2].alias("month"),
        ints[3].alias("day"),
        rainfall.alias("rainfall"),
        F.get(f, 13).alias("flag"),
    )


# ---------------------------------------------------------------- generic

def parse_delimited(lines: DataFrame, column: str, sep: str, fields: Sequence[tuple[str, str, int]],
                    n_fields: int | None = None, on_error: str = "drop", keep: Sequence[str] = ()) -> DataFrame:
    """Type delimited text records by position.

    ``fields`` lists (name, Spark type, position).  A record parses when it
    has ``n_fields`` fields (when given, else enough for every position) and
    every listed field casts to its type.  ``on_error``: 'drop' keeps parsing
    records, 'null' keeps all with NULL for bad fields, 'fail' stops the job
    at the first bad record.  ``keep`` columns are carried along.
    """
    if on_error not in ("drop", "null", "fail"):
        raise ValueError("on_error must be 'drop', 'null' or 'fail'")
    f = split_fields(F.col(column), sep)
    need = n_fields if n_fields is not None else max(p for _, _, p in fields) + 1
    count_ok = (F.size(f) == need) if n_fields is not None else (F.size(f) >= need)
    typed = [F.get(f, p).try_cast(t) if t != "string" else F.get(f, p) for _, t, p in fields]
    ok = count_ok
    for v in typed:
        ok = ok & v.isNotNull()
    cols = [*keep, *[F.when(count_ok, v).alias(n) for v, (n, _, _) in zip(typed, fields)]]
    out = lines.select(*cols, F.coalesce(ok, F.lit(False)).alias("__ok"))
    if on_error == "drop":
        return out.where("__ok").drop("__ok")
    if on_error == "fail":
        # a row filter is never pruned away, so any action over the result meets a bad record
        failure = F.when(~F.col("__ok"), F.raise_error(F.lit(f"unparsable record in column {column}")))
        return out.where(failure.isNull()).drop("__ok")
    return out.drop("__ok")


def parse_vectors(lines: DataFrame, column: str = "value", sep: str = " ", keep: Sequence[str] = (),
                  width: int | None = None) -> DataFrame:
    """Numeric text lines to ``features ARRAY<DOUBLE>``; lines with anything but decimal numbers are dropped.

    With ``width``, lines of more or fewer numbers are dropped too.
    """
    parts = F.filter(F.split(F.trim(F.col(column)), _sep_regex(sep), -1), lambda x: x != "")
    values = F.transform(parts, lambda x: F.when(x.rlike(DECIMAL), x.try_cast("double")))
    out = lines.select(*keep, values.alias("features"))
    size = F.size("features")
    return out.where(F.forall("features", lambda x: x.isNotNull()) & ((size > 0) if width is None else (size == width)))


def _sep_regex(sep: str) -> str:
    return " +" if sep == " " else "".join("\\" + c if c in r".^$|?*+()[]{}\\" else c for c in sep)
