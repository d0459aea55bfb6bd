"""Reading messages: decode, parse, validate and shape for the three tables.

A reading message is a flat UTF-8 JSON object with twelve fields.  Parsing
never drops a message: missing or mistyped fields become null and the row
is flagged ``malformed``.  Validation applies the raw-table and
feature-table constraints and records every reason a row is rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions import calendar
from aerocast.functions.features import interaction_columns, live_calendar_columns
from aerocast.functions.json_text import is_json_object
from aerocast.functions.once import with_computed_once
from aerocast.schemas import (
    LOCATION_MAX_CHARS,
    POLLUTANT_MAX_CHARS,
    RAW_INTEGER_COLUMNS,
    READING_COLUMNS,
    READING_FIELDS,
    READING_TO_FEATURE,
    STATION_MAX_CHARS,
    TOPIC_KEY,
)

_CORRUPT = "_corrupt_record"

# The reading fields as from_json reads them: time is kept as text and
# parsed afterwards, so that only the two accepted forms survive.
_WIRE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType() if name == "time" else dtype)
        for name, dtype in READING_FIELDS
    ]
    + [T.StructField(_CORRUPT, T.StringType())]
)

# The same fields as raw JSON text: a bare NaN token comes back quoted, a
# JSON string without its quotes.
_RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name, _ in READING_FIELDS])


def decode_messages(landed: DataFrame) -> DataFrame:
    """Landed topic rows -> one row per distinct (partition, offset), with
    the message bytes decoded to text.

    Rows landed twice verbatim share their (topic, partition, offset) and are
    kept once; each message moves across the network once for it, which also
    spreads the costly parse that follows.
    """
    unique = landed.select("topic", *TOPIC_KEY, "broker_time", "value").dropDuplicates(["topic", *TOPIC_KEY])
    return unique.select(*TOPIC_KEY, "broker_time", F.col("value").cast("string").alias("text"))


def reading_time(text: Column) -> Column:
    """Message time: ``yyyy-MM-dd HH:mm:ss`` wall clock, or ISO text with T
    and Z or an offset converted to UTC; anything else is null."""
    return calendar.parse_clock_text(text, plain_space=True, t_offset=True)


def _typed_field(name: str, dtype: T.DataType) -> Column:
    """One reading field as its type.  A quoted "NaN" or "Infinity" is text
    for a number and gives null, while the bare token NaN gives NaN; only
    rows holding such a value are read a second time, as raw text, to tell
    the two apart."""
    value = F.col(f"_m.{name}")
    if name == "time":
        return reading_time(value)
    if isinstance(dtype, T.StringType):
        # A number, boolean, array or object read into a text field comes
        # back as its JSON text; only values that could be such text are
        # read again with their JSON type kept, to null them.
        maybe_other = value.rlike(r"^(-?[0-9]|true$|false$|\[|\{)")
        original = F.from_json(F.col("text"), f"struct<{name}: variant>").getField(name)
        not_text = ~F.coalesce(F.to_json(original).startswith('"'), F.lit(True))
        return F.when(F.coalesce(maybe_other, F.lit(False)) & not_text, F.lit(None).cast(dtype)).otherwise(value)
    if isinstance(dtype, T.DoubleType):
        special = F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
        raw = F.from_json(F.col("text"), _RAW_SCHEMA).getField(name)
        quoted = ~F.coalesce(raw.startswith('"'), F.lit(False))
        return F.when(F.coalesce(special, F.lit(False)) & quoted, F.lit(None).cast(dtype)).otherwise(value)
    return value


def parse_messages(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse message text into the twelve typed reading fields.

    ``malformed`` is true when the text is null, empty or not a JSON object
    (all fields are then null), or when a present, non-null field could not
    be read as its type (text for a number, a fraction for an integer, a
    time in another form).  The token NaN gives NaN; unknown fields are
    ignored.

    The text is parsed once against the typed schema: a field of the wrong
    JSON type is nulled and sets the corrupt-record column, and anything
    that is not a JSON object gives all nulls and sets it too.
    """
    keep = TOPIC_KEY if keep is None else keep
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}
    # Filters on anything derived from the parse (accepted, store_ok) must
    # neither parse the text again nor work out the typed fields again, so both
    # are computed once per row.  The time has a step of its own, which keeps the
    # generated methods short.
    parsed = with_computed_once(decoded, [*keep, "text"], _m=F.from_json(F.col("text"), _WIRE_SCHEMA, opts))
    typed = parsed.withColumn("_is_object", is_json_object(F.col("text")))
    done = [*keep, "text", "_m", "_is_object"]
    for step in (["time"], [name for name, _ in READING_FIELDS if name != "time"]):
        typed = with_computed_once(typed, done, **{
            name: F.when(F.col("_is_object"), _typed_field(name, dtype))
            for name, dtype in READING_FIELDS if name in step
        })
        done += step
    lost_time = F.col("_m.time").isNotNull() & F.col("time").isNull()
    lost_number = F.lit(False)
    for name, dtype in READING_FIELDS:
        if name != "time" and isinstance(dtype, (T.DoubleType, T.StringType)):
            lost_number = lost_number | (F.col(f"_m.{name}").isNotNull() & F.col(name).isNull())
    malformed = (
        ~F.col("_is_object")
        | F.col("_m").isNull()
        | F.col(f"_m.{_CORRUPT}").isNotNull()
        | F.coalesce(lost_time, F.lit(False))
        | F.coalesce(lost_number, F.lit(False))
    )
    return typed.select(*keep, *READING_COLUMNS, malformed.alias("malformed"), "text")


def _broken_constraints() -> dict[str, Column]:
    """Each constraint's name and whether a parsed reading breaks it.

    Text lengths count Unicode code points with no trimming.  Measures are
    not checked: null, NaN and out-of-range values pass.
    """
    station_len = F.char_length(F.col("station"))
    return {
        "aqi_null": F.col("aqi").isNull(),
        "idx_null": F.col("idx").isNull(),
        "station_null": F.col("station").isNull(),
        "time_null": F.col("time").isNull(),
        "station_too_long": F.coalesce(station_len > STATION_MAX_CHARS, F.lit(False)),
        "pollutant_too_long": F.coalesce(F.char_length(F.col("dominentpol")) > POLLUTANT_MAX_CHARS, F.lit(False)),
        "location_too_long": F.coalesce(station_len > LOCATION_MAX_CHARS, F.lit(False)),
    }


def rejection_reasons() -> Column:
    """Sorted list of the constraints a parsed reading breaks."""
    return F.array_sort(F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in _broken_constraints().items()])))


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``reasons``, ``accepted`` (fit for the raw table: nothing but an
    over-long location name) and ``store_ok`` (fit for the feature table:
    no reason at all)."""
    broken = _broken_constraints()
    for_features = broken.pop("location_too_long")
    # plain conditions, so that a filter on them builds no list of reasons
    accepted = ~reduce(Column.__or__, broken.values())
    return parsed.withColumns({
        "reasons": rejection_reasons(),
        "accepted": accepted,
        "store_ok": accepted & ~for_features,
    })


def to_int_half_even(c: Column) -> Column:
    """Round half to even and store as INT; NaN, null and values outside the
    INT range give null."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(F.bround(c, 0)).try_cast("int")


def raw_rows(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Raw-table rows for accepted readings: humidity and particulate values
    as integers, everything else as parsed."""
    keep = TOPIC_KEY if keep is None else keep
    cols = [
        to_int_half_even(F.col(c)).alias(c) if c in RAW_INTEGER_COLUMNS else F.col(c)
        for c in READING_COLUMNS
    ]
    return validated.filter(F.col("accepted")).select(*keep, *cols)


def feature_columns() -> list[Column]:
    """Feature-store columns of a parsed reading, unrounded, with the live
    weekday convention."""
    renamed = {v: k for k, v in READING_TO_FEATURE.items()}
    base = [F.col(renamed[c]).alias(c) for c in ["location_id", "date", "pm1", "pm10", "pm25", "rh", "temp"]]
    return base


def feature_rows(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Feature-store rows for readings that pass every constraint; repeated
    readings stay separate rows.  The same projection serves batch and
    streaming plans."""
    keep = TOPIC_KEY if keep is None else keep
    stored = validated.filter(F.col("store_ok")).select(*keep, *feature_columns())
    return stored.select(
        *keep,
        "location_id", "date", "pm1", "pm10", "pm25", "rh", "temp",
        *live_calendar_columns(F.col("date")),
        *interaction_columns(),
    )


def dead_letters(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages that could not be stored fully, with their original text,
    their reasons and whether the raw table still received them."""
    keep = TOPIC_KEY if keep is None else keep
    return validated.filter(~F.col("store_ok")).select(
        *keep, "text", "reasons", F.col("accepted").alias("raw_written")
    )


def encode_reading(prefix: str = "") -> Column:
    """JSON text of the twelve flat reading fields: every key present, nulls
    as JSON null, time as ``yyyy-MM-dd HH:mm:ss``.

    ``to_json`` writes NaN and infinities as quoted text, which a reader
    takes for text in a number field; they are turned back into the bare
    NaN, Infinity and -Infinity tokens.  Inside a JSON string every quote is
    escaped, so the pattern only matches the number fields themselves.
    """
    fields = [
        (calendar.clock_text(F.col(prefix + c)) if c == "time" else F.col(prefix + c)).alias(c)
        for c in READING_COLUMNS
    ]
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    numbers = "|".join(name for name, dtype in READING_FIELDS if isinstance(dtype, T.DoubleType))
    return F.regexp_replace(text, f'"({numbers})":"(NaN|Infinity|-Infinity)"', "\"$1\":$2")
