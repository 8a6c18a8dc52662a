"""Parsers for landed text families other than exchange feeds: minute bars, vehicle
incidents, task logs and third-party ticket sales.

Each parser maps landed lines (file_path, line_no, line) to typed rows with column
expressions only; malformed values become NULL or the line is dropped, as each format
states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.parsing import (
    parse_date,
    parse_decimal,
    parse_double,
    parse_int,
    parse_long,
    parse_timestamp,
    strip_whitespace,
)

# ---- minute bars ---------------------------------------------------------------------

BAR_HEADER = "Datetime,Open,High,Low,Close,Volume"
_BAR_PATH = r"^bars/([^/]+)/([^/]+)_data\.csv$"


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Bar files 'bars/<date>/<SYMBOL>_data.csv' to (date, symbol, bar_time, open, high,
    low, close, volume). The header line is skipped; empty or unreadable fields are NULL.
    bar_time keeps the wall-clock time and drops the UTC offset."""
    path = F.col("file_path")
    bars = lines.where(path.rlike(_BAR_PATH) & (F.col("line") != BAR_HEADER))
    parts = F.split(F.col("line"), ",", -1)
    stamp = F.get(parts, 0)
    wall = F.regexp_extract(stamp, r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)", 1)
    return bars.select(
        parse_date(F.regexp_extract(path, _BAR_PATH, 1)).alias("date"),
        F.regexp_extract(path, _BAR_PATH, 2).alias("symbol"),
        parse_timestamp(wall).alias("bar_time"),
        parse_double(F.get(parts, 1)).alias("open"),
        parse_double(F.get(parts, 2)).alias("high"),
        parse_double(F.get(parts, 3)).alias("low"),
        parse_double(F.get(parts, 4)).alias("close"),
        parse_long(F.get(parts, 5)).alias("volume"),
    )


# ---- vehicle incidents ---------------------------------------------------------------


def parse_incident_lines(lines: DataFrame) -> DataFrame:
    """Headerless incident lines, comma-separated with no quoting: field 1 is the incident
    type, 2 the VIN, 3 the make and 5 the year. Lines with fewer than six fields are
    skipped. Values are kept exactly as written."""
    parts = F.split(F.col("line"), ",", -1)
    return lines.where(F.size(parts) >= 6).select(
        F.get(parts, 0).alias("incident_id"),
        F.get(parts, 1).alias("incident_type"),
        F.get(parts, 2).alias("vin"),
        F.get(parts, 3).alias("make"),
        F.get(parts, 4).alias("model"),
        F.get(parts, 5).alias("year"),
    )


# ---- task logs -----------------------------------------------------------------------

# '[yyyy-MM-dd HH:mm:ss,f] {file_info} LEVEL - message' with optional white space around
# the parts; the fraction has one to six digits and only these three levels are entries.
_LOG_TIME_RE = r"(?s)^\s*\[\s*([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{1,6})\s*\]"
_LOG_RE = _LOG_TIME_RE + r"\s*\{(.*?)\}\s*(INFO|ERROR|WARNING)\s*-\s*(.*\S)?"
LOG_LEVELS = ("INFO", "ERROR", "WARNING")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Log lines to (file_path, line_no, ts, file_info, level, message); lines that do not
    fit the entry format in full are dropped. ts is TIMESTAMP_NTZ with the comma fraction
    read as a decimal fraction of a second."""
    line = F.col("line")

    def grp(i: int):
        return F.regexp_extract(line, _LOG_RE, i)

    # Needed twice, to drop lines and for the result: its pattern ends where the time does.
    ts = parse_timestamp(F.replace(F.regexp_extract(line, _LOG_TIME_RE, 1), F.lit(","), F.lit(".")))
    return lines.where(line.rlike(_LOG_RE) & ts.isNotNull()).select(
        "file_path",
        "line_no",
        ts.alias("ts"),
        strip_whitespace(grp(2)).alias("file_info"),
        grp(3).alias("level"),
        strip_whitespace(grp(4)).alias("message"),
    )


def format_log_time(ts) -> F.Column:
    """'yyyy-MM-dd HH:mm:ss', then '.' and six digits unless the fraction is zero."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(frac == "000000", whole).otherwise(F.concat(whole, F.lit("."), frac))


def format_log_entry(ts, file_info, level, message) -> F.Column:
    """'[time] {file_info} LEVEL - message' as a report line."""
    return F.concat(F.lit("["), format_log_time(ts), F.lit("] {"), file_info, F.lit("} "), level, F.lit(" - "), message)


# ---- ticket sales --------------------------------------------------------------------

SALE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "ticket_id",
            "trans_date",
            "event_id",
            "event_name",
            "event_date",
            "event_type",
            "event_city",
            "customer_id",
            "price",
            "num_tickets",
        ]
    ]
)

SALE_SCHEMA = T.StructType(
    [
        T.StructField("ticket_id", T.LongType()),
        T.StructField("trans_date", T.DateType()),
        T.StructField("event_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_city", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("price", T.DecimalType(10, 2)),
        T.StructField("num_tickets", T.IntegerType()),
    ]
)


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Third-party sale CSV lines (header on line 1 skipped, double-quote quoting) to the ten
    sale columns by position; unreadable values become NULL (dates must be yyyy-MM-dd)."""
    body = lines.where(F.col("line_no") > 1)
    rec = F.from_csv(F.col("line"), SALE_TEXT_SCHEMA.simpleString(), {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    staged = body.select(rec.alias("r"))
    return staged.select(
        parse_long(F.col("r.ticket_id")).alias("ticket_id"),
        parse_date(F.col("r.trans_date")).alias("trans_date"),
        parse_long(F.col("r.event_id")).alias("event_id"),
        F.col("r.event_name").alias("event_name"),
        parse_date(F.col("r.event_date")).alias("event_date"),
        F.col("r.event_type").alias("event_type"),
        F.col("r.event_city").alias("event_city"),
        parse_long(F.col("r.customer_id")).alias("customer_id"),
        parse_decimal(F.col("r.price"), 10, 2).alias("price"),
        parse_int(F.col("r.num_tickets")).alias("num_tickets"),
    )
