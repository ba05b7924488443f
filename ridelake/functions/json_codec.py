"""JSON payloads of ride messages: decode with accept/reject, and encode.

A message is accepted when its value is one JSON object whose present
fields fit the ride schema: text fields take strings or numbers (a number
becomes its text), times and minutes take JSON integers, distance and fare
take JSON numbers or the strings "NaN", "Infinity" and "-Infinity". Anything else --
booleans, objects or arrays in ride fields,
NULL, empty or blank values, broken or truncated JSON, a non-object,
quoted or fractional integers, ISO-string times, bytes that are not UTF-8 --
is rejected. Unknown fields are ignored and names are case-sensitive.

Decoding uses Spark's ``from_json`` in permissive mode with a corrupt-record
column: the struct is NULL for NULL or blank input and the corrupt column
is set for every type or syntax error, so both signal a rejection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.calendar import from_epoch_millis
from ridelake.schemas import (
    ENVELOPE_COLUMNS,
    MALFORMED_ERROR,
    RIDE_COLUMNS,
    RIDE_WIRE_SCHEMA,
    TIME_FIELDS,
)

CORRUPT_COLUMN = "_corrupt_record"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNonNumericNumbers": "false",
}

_NUMBERS = "(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)"
_NOT_FINITE = ("NaN", "Infinity", "-Infinity")


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parse_carefully(value_col: Column, wire_schema: T.StructType, numbers_as_text: bool) -> Column:
    """The payload by the JSON types of its text and float fields, read as VARIANT, which keeps them."""
    text = value_col.cast("string")
    loose = [isinstance(f.dataType, (T.StringType, T.FloatType)) for f in wire_schema]
    types = [T.StructField(f.name, T.VariantType() if v else f.dataType) for f, v in zip(wire_schema, loose)]
    texts = [f for f in wire_schema if isinstance(f.dataType, T.StringType)]
    both = F.struct(
        F.from_json(text, _with_corrupt(T.StructType(types)), JSON_OPTIONS).alias("typed"),
        F.from_json(text, T.StructType(texts), JSON_OPTIONS).alias("texts"),
    )

    def checked(rows: Column) -> Column:
        fits, columns = F.lit(True), []
        for field, variant in zip(wire_schema, loose):
            value = rows["typed"][field.name]
            if variant:
                kind, content = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
                is_text = isinstance(field.dataType, T.StringType)
                string_fits = (kind == "STRING") & (F.lit(True) if is_text else content.isin(*_NOT_FINITE))
                number_fits = kind.rlike(f"^{_NUMBERS}$") if numbers_as_text or not is_text else F.lit(False)
                fits = fits & F.coalesce((kind == "VOID") | string_fits | number_fits, F.lit(True))
                value = rows["texts"][field.name] if is_text else content.try_cast(field.dataType)
            columns.append(value.alias(field.name))
        corrupt = F.coalesce(rows["typed"][CORRUPT_COLUMN], F.when(~fits, F.lit("misfit")))
        return F.struct(*columns, corrupt.alias(CORRUPT_COLUMN))

    return _bind(both, checked)


def parse_payload(
    value_col: Column, wire_schema: T.StructType = RIDE_WIRE_SCHEMA, numbers_as_text: bool = True
) -> Column:
    """The payload as a struct of the wire schema that carries the corrupt column.

    One plain parse settles almost every payload. It turns an object, an array
    or ``true`` in a text field into text, though, and rejects "NaN", so those
    that it rejects or that hold such text are read again for the JSON types of
    their fields. A field of the wrong type sets the corrupt column, like a
    syntax error.
    """
    parsed = F.from_json(value_col.cast("string"), _with_corrupt(wire_schema), JSON_OPTIONS)
    unsure = r"^([{\[]|true$|false$)" if numbers_as_text else r"^([{\[0-9-]|true$|false$)"

    def settled(row: Column) -> Column:
        doubtful = row[CORRUPT_COLUMN].isNotNull()
        for field in wire_schema:
            if isinstance(field.dataType, T.StringType):
                doubtful = doubtful | F.coalesce(row[field.name].rlike(unsure), F.lit(False))
            elif isinstance(field.dataType, T.FloatType):
                doubtful = doubtful | F.coalesce(F.abs(row[field.name]) == float("inf"), F.lit(False))
        careful = F.when(doubtful, _parse_carefully(value_col, wire_schema, numbers_as_text)).otherwise(row)
        return F.when(row.isNotNull(), careful)

    return _bind(parsed, settled)


def is_accepted(parsed: Column, value_col: Column | None = None) -> Column:
    """Accepted when the struct exists, no field failed to parse and, given
    the payload, its bytes are valid UTF-8 (the parser would otherwise read
    broken bytes as replacement characters)."""
    ok = parsed.isNotNull() & parsed.getField(CORRUPT_COLUMN).isNull()
    if value_col is not None:
        ok = ok & F.coalesce(F.is_valid_utf8(value_col.cast("string")), F.lit(False))
    return ok


def single_json_document(value_col: Column) -> Column:
    """The payload as a VARIANT when it is exactly one JSON document, else NULL.

    Spark's JSON readers stop after the first complete value and ignore any
    trailing text. Wrapping the payload in brackets and requiring a
    one-element array rejects trailing text, concatenated documents and
    blank input, in one built-in parse. Invalid UTF-8 is rejected too.
    """
    text = value_col.cast("string")
    arr = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast("array<variant>")
    return F.when(F.is_valid_utf8(text) & (F.size(arr) == 1), F.get(arr, 0))


STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false"}


def single_json_text(value_col: Column) -> Column:
    """The payload's text when it is exactly one JSON document, else NULL.

    The same bracket test as ``single_json_document``, read with Jackson
    into ``array<string>`` instead of building a VARIANT: for callers that
    only need the text or its top-level keys this is about twice as fast.
    """
    text = value_col.cast("string")
    arr = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    return F.when(F.is_valid_utf8(text) & (F.size(arr) == 1), text)


def decode_envelopes(
    messages: DataFrame,
    wire_schema: T.StructType = RIDE_WIRE_SCHEMA,
    parsed_col: str = "_ride",
    accepted_col: str = "_accepted",
) -> DataFrame:
    """Add the parsed payload struct and the accept flag to every message.

    The parse sits under a generator so the optimizer cannot copy it into
    later filters: each payload is parsed exactly once per plan.
    """
    parsed = messages.select(
        "*", F.explode(F.array(parse_payload(F.col("value"), wire_schema))).alias(parsed_col)
    )
    return parsed.withColumn(accepted_col, is_accepted(F.col(parsed_col), F.col("value")))


def ride_columns_from(parsed_col: str = "_ride", wire_schema: T.StructType = RIDE_WIRE_SCHEMA) -> list[Column]:
    """The decoded ride fields in schema order; epoch-ms times become timestamps."""
    cols = []
    for field in wire_schema.fields:
        c = F.col(f"{parsed_col}.{field.name}")
        if field.name in TIME_FIELDS:
            c = from_epoch_millis(c)
        cols.append(c.alias(field.name))
    return cols


def decode_rides(
    messages: DataFrame, keep: list[str] | None = None, wire_schema: T.StructType = RIDE_WIRE_SCHEMA
) -> DataFrame:
    """Accepted messages as ride rows, plus any ``keep`` columns.

    ``wire_schema`` defaults to the ten ride fields; widening it (say with
    ``tip_usd``) is how a new payload field reaches the table.
    """
    decoded = decode_envelopes(messages, wire_schema)
    extra = [F.col(c) for c in (keep or [])]
    return decoded.where(F.col("_accepted")).select(*ride_columns_from(wire_schema=wire_schema), *extra)


def rejected_messages(
    messages: DataFrame, error: str = MALFORMED_ERROR, wire_schema: T.StructType = RIDE_WIRE_SCHEMA
) -> DataFrame:
    """Messages that fail to decode: the envelope unchanged plus ``error``."""
    decoded = decode_envelopes(messages, wire_schema)
    return decoded.where(~F.col("_accepted")).select(*ENVELOPE_COLUMNS, F.lit(error).alias("error"))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rides, dead letters) from one message DataFrame or stream."""
    return decode_rides(messages), rejected_messages(messages)


def encode_ride_json(rides: DataFrame) -> Column:
    """UTF-8 JSON bytes of the ten ride fields, nulls written as null.

    Times go out as epoch milliseconds truncated toward negative infinity;
    NaN and infinities as the strings Spark's reader turns back into floats.
    """
    fields = []
    for name in RIDE_COLUMNS:
        c = F.col(name)
        if name in TIME_FIELDS:
            c = F.unix_millis(c)
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).cast("binary")


__all__ = [
    "CORRUPT_COLUMN",
    "decode_envelopes",
    "decode_rides",
    "encode_ride_json",
    "is_accepted",
    "parse_payload",
    "rejected_messages",
    "ride_columns_from",
    "split_messages",
]
