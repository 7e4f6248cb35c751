"""Parsers that turn raw feeds into typed records, with their rejects.

Every parser classifies each input row once: accepted rows carry a null
``reason``, dropped rows the first rule they break.  ``parse_*`` keeps the
accepted rows, ``*_rejects`` the others, so the two always add up to the input.

Rows are selected with ``select_by_reason``, which emits each row through a
zero-or-one element ``explode`` rather than a ``Filter``: the optimizer would
push a filter below the staged projections and repeat the whole parse inside
its condition, while the generator keeps one parse per row in one generated
stage.

Broker feeds may redeliver a message under the same offset; such copies are
identical rows, so they are removed with a hash ``distinct`` on the narrow
parsed columns, after projection, keeping the shuffle small and map-side
combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeflow.functions.text import (empty_as_null, fields, strict_decimal,
                                      strict_int, trim_blank, trim_chars)

# Status feed: `yyyy/MM/dd HH:mm:ss.SSS ,country,state,city,status`.
STATUS_TIME_FORMAT = "yyyy/MM/dd HH:mm:ss.SSS"
STATUS_FIELDS = ["country", "state", "city", "status"]

# Order feed: fourteen pipe-separated fields, in this order.
ORDER_FIELDS = [
    "ordernumber", "firstname", "lastname", "street1", "street2", "street3",
    "city", "state", "country", "postalcode", "phonenumber1", "email",
    "merchantName", "categoryname",
]

# Address files: ID and six text fields.
ADDRESS_FIELDS = ["addressline1", "addressline2", "city", "state", "zip", "county"]


def _as_timestamp(col: str):
    return F.col(col).cast("timestamp")


def select_by_reason(classified: DataFrame, cols: list[str], accepted: bool = True,
                     reason: str = "reason") -> DataFrame:
    """Columns ``cols`` of the rows whose ``reason`` is null (or, if not
    ``accepted``, not null), each row parsed once."""
    keep = F.col(reason).isNull() if accepted else F.col(reason).isNotNull()
    row = F.struct(*[F.col(c) for c in cols])
    picked = F.explode(F.when(keep, F.array(row)).otherwise(F.array()))
    return classified.select(picked.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])


# ---------------------------------------------------------------- status lines

def classify_status_lines(lines: DataFrame) -> DataFrame:
    """Status lines with parsed fields and a ``reason`` (null when accepted).

    The field array and the time are computed once, in their own projection,
    and every later expression reads them as columns.
    """
    split = lines.select("msg_offset", _as_timestamp("arrived").alias("arrived"), "line",
                         fields("line", ",").alias("_f"))
    timed = split.withColumn("_t", trim_blank(F.get(F.col("_f"), 0)))
    timed = timed.withColumn("_ts", F.try_to_timestamp(F.col("_t"), F.lit(STATUS_TIME_FORMAT)))
    # Formatting back must give the text itself: this rejects other layouts,
    # missing digits and impossible dates or hours.
    exact = F.date_format(F.col("_ts"), STATUS_TIME_FORMAT) == F.col("_t")
    reason = (F.when(F.col("line").isNull(), F.lit("null_line"))
              .when(F.size("_f") != 5, F.lit("field_count"))
              .when(~F.coalesce(exact, F.lit(False)), F.lit("bad_time")))
    named = [empty_as_null(trim_blank(F.get(F.col("_f"), i + 1))).alias(name)
             for i, name in enumerate(STATUS_FIELDS)]
    return timed.select("msg_offset", "arrived", "line", reason.alias("reason"),
                        F.col("_ts").alias("ts"), *named)


def parse_status(lines: DataFrame, keep_arrival: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """Typed status events, one per distinct ``msg_offset``.

    Output: msg_offset, ts, country, state, city, status (and ``arrived`` when
    ``keep_arrival``); ``columns`` narrows that to msg_offset and the named
    columns, so a report shuffles only what it reads.  Times are UTC wall
    time; names keep case and Unicode, are trimmed of spaces and tabs, and
    empty names become null.
    """
    cols = ["ts", *STATUS_FIELDS] + (["arrived"] if keep_arrival else [])
    if columns is not None:
        cols = [c for c in columns if c != "msg_offset"]
    return select_by_reason(classify_status_lines(lines), ["msg_offset", *cols]).distinct()


def status_rejects(lines: DataFrame) -> DataFrame:
    """Dropped status messages with the first rule they break."""
    return select_by_reason(classify_status_lines(lines), ["msg_offset", "line", "reason"],
                            accepted=False).distinct()


# -------------------------------------------------------------- order messages

def classify_order_messages(messages: DataFrame, ts: Column | None = None) -> DataFrame:
    """Order messages split into fields, with ``n_fields`` and ``reason``.

    Trailing pipes are removed before splitting, so extra trailing pipes are
    accepted while an empty last field shortens the message.  ``dateTime`` is
    the broker arrival time, or ``ts`` (for example ``current_timestamp()``)
    for sources that carry none.
    """
    stripped = F.regexp_replace(F.col("value"), r"\|+\z", "")
    stamp = ts if ts is not None else _as_timestamp("arrived")
    split = messages.select("msg_offset", stamp.alias("dateTime"), "value",
                            fields(stripped, "|").alias("_f"))
    n_fields = F.when(F.col("value").isNotNull(), F.size("_f"))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(n_fields != 14, F.lit("field_count")))
    named = [F.get(F.col("_f"), i).alias(name) for i, name in enumerate(ORDER_FIELDS)]
    return split.select(
        "msg_offset", "dateTime", "value",
        n_fields.cast("int").alias("n_fields"), reason.alias("reason"), *named)


def parse_orders(messages: DataFrame, columns: list[str] | None = None,
                 ts: Column | None = None) -> DataFrame:
    """Well-formed 14-field orders, one per distinct ``msg_offset``.

    ``dateTime`` is the broker arrival time (or ``ts``); fields are kept
    exactly as sent.  ``columns`` narrows the output to msg_offset and the
    named columns.
    """
    cols = ["dateTime", *ORDER_FIELDS] if columns is None else [
        c for c in columns if c != "msg_offset"]
    return select_by_reason(classify_order_messages(messages, ts),
                            ["msg_offset", *cols]).distinct()


def order_rejects(messages: DataFrame) -> DataFrame:
    """Dropped order messages with the reason and their field count."""
    return select_by_reason(classify_order_messages(messages),
                            ["msg_offset", "value", "reason", "n_fields"], accepted=False).distinct()


# --------------------------------------------------------------- address lines

def classify_address_lines(lines: DataFrame) -> DataFrame:
    """Address lines split at commas, with the ID and a ``reason``."""
    split = lines.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line",
                         fields("line", ",").alias("_f"))
    split = split.withColumn("_id", strict_int(trim_chars(F.get(F.col("_f"), 0), " ")))
    reason = (F.when(F.size("_f") < 7, F.lit("too_few_fields"))
              .when(F.col("_id").isNull(), F.lit("bad_id")))
    named = [F.get(F.col("_f"), i + 1).alias(name) for i, name in enumerate(ADDRESS_FIELDS)]
    return split.select("file_name", "line_no", "line", reason.alias("reason"),
                        F.col("_id").alias("ID"), *named)


def parse_addresses(lines: DataFrame) -> DataFrame:
    """Typed addresses, one per distinct (file_name, line_no).

    The first seven comma fields are used; text stays exactly as written and
    ZIP codes stay text.
    """
    return select_by_reason(classify_address_lines(lines),
                            ["file_name", "line_no", "ID", *ADDRESS_FIELDS]).distinct()


def address_rejects(lines: DataFrame) -> DataFrame:
    """Dropped address lines with the first rule they break."""
    return select_by_reason(classify_address_lines(lines),
                            ["file_name", "line_no", "line", "reason"], accepted=False).distinct()


# ----------------------------------------------------------------- point lines

def classify_point_lines(lines: DataFrame, col: str = "line") -> DataFrame:
    """Tab-separated ``lon<TAB>lat`` lines with values and a ``reason``."""
    split = lines.select(F.col(col).alias("line"), fields(col, "\t").alias("_f"))
    valued = split.select(
        "line", F.size("_f").alias("_n"),
        strict_decimal(trim_chars(F.get(F.col("_f"), 0), " ")).alias("lon"),
        strict_decimal(trim_chars(F.get(F.col("_f"), 1), " ")).alias("lat"))
    in_box = F.col("lon").between(-180.0, 180.0) & F.col("lat").between(-90.0, 90.0)
    unreadable = (F.col("_n") < 2) | F.col("lon").isNull() | F.col("lat").isNull()
    reason = (F.when(unreadable, F.lit("unparsable"))
              .when(~in_box, F.lit("out_of_range")))
    return valued.select("line", "lon", "lat", reason.alias("reason"))


def parse_points(lines: DataFrame, col: str = "line") -> DataFrame:
    """Valid points: finite values inside [-180, 180] x [-90, 90], bounds included.

    Repeated lines stay repeated; values are the exact doubles of the text.
    """
    return select_by_reason(classify_point_lines(lines, col), ["line", "lon", "lat"])


def point_rejects(lines: DataFrame, col: str = "line") -> DataFrame:
    """Point lines that are not valid points, with the reason."""
    return select_by_reason(classify_point_lines(lines, col), ["line", "reason"], accepted=False)


# ------------------------------------------------------------------ key-value

def lines_to_pairs(lines: DataFrame, col: str = "line", sep: str = ",") -> DataFrame:
    """First field as key, second as value (null without a separator)."""
    parts = fields(col, sep)
    return lines.select(F.get(parts, 0).alias("key"), F.get(parts, 1).alias("value"))
