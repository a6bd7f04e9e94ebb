"""JSON payload parsing with strict type checking.

``from_json`` is lenient: it coerces numbers to strings and accepts single quotes and trailing
text. Parsing to ``VARIANT`` preserves each value's JSON type so it can be validated.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

from gamewatch.functions.sql_text import sql_name

# ISO 8601 calendar date and time in basic or extended format, followed by Z or a UTC offset.
# Minutes, seconds and fractional seconds are optional.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)T(?<hour>\d\d)"
    r"((?<colon>:?)(?<minute>\d\d)(\k<colon>(?<second>\d\d)([.,](?<fraction>\d+))?)?)?"
    r"(?<zone>Z|[+-]\d\d(:?\d\d)?)\z"
)
_ISO_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day}T${hour}:${minute}:${second}.${fraction}0${zone}"
)

# Extended format with seconds, which Spark can cast directly.
_CASTABLE_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"
)

# ISO 8601 ordinal date (YYYY-DDD) or week date (YYYY-Www-D), followed by the time.
_ORDINAL_OR_WEEK_DATE_PATTERN = r"\A(\d{4})(-?)(?:(\d{3})|W(\d\d)\2([1-7]))(T.*)\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def is_blank(text: Column) -> Column:
    """Return true if ``text`` is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def parse_json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Parse the given fields into a struct of variants, or null if ``text`` is not one JSON object.

    The parser stops after the first complete value and ignores trailing content. To detect this,
    the text is wrapped in an array with its own hash as a sentinel: the hash is the second and last
    element only if the text is exactly one value. An object with a duplicate key in ``field_names``
    is ambiguous and yields null. Other duplicate keys are allowed.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.try_parse_json(wrapped)
    # Spark reuses the parsed value across branches only if the first condition references it twice.
    is_single_value = parsed.isNotNull() & (
        F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
    )
    struct_ddl = (
        f"struct<{', '.join(f'{sql_name(name)}: variant' for name in field_names)}>"
    )
    return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", struct_ddl)).when(
        parsed.isNull(), _parse_json_with_duplicate_keys(text, field_names, struct_ddl)
    )


def _parse_json_with_duplicate_keys(
    text: Column, fields: Sequence[str], struct_ddl: str
) -> Column:
    """Parse only ``fields`` with a slower fallback parser, as variants reject duplicate keys."""
    wrapped = F.concat(
        F.lit('{"values":['), text, F.lit('],"end":'), F.xxhash64(text), F.lit("}")
    )
    schema = f"values array<{struct_ddl}>, end bigint, broken string"
    parsed = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    keys = F.json_object_keys(text)
    key_counts = [F.size(keys) - F.size(F.array_remove(keys, name)) for name in fields]
    is_single_object = (
        (F.json_object_keys(wrapped) == F.lit(["values", "end"]))
        & (F.array_max(F.array(*key_counts)) <= 1)
        & parsed["broken"].isNull()
        & (parsed["end"] == F.xxhash64(text))
        & (F.size(parsed["values"]) == 1)
    )
    return F.when(is_single_object, F.get(parsed["values"], 0))


def is_present(value: Column) -> Column:
    """Return true if the variant is neither SQL NULL nor JSON ``null``."""
    return value.isNotNull() & ~F.is_variant_null(value)


def strict_cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if its JSON type does not match.

    Integers must be integer literals that fit in 64 bits, doubles may be any finite number, and
    timestamps must be valid ISO 8601 strings.
    """
    json_type = F.schema_of_variant(value)
    match data_type:
        case StringType():
            is_valid = json_type == "STRING"
        case LongType():
            is_valid = json_type == "BIGINT"
        case DoubleType():
            is_number = F.substring_index(json_type, "(", 1).isin(
                "BIGINT", "DECIMAL", "DOUBLE"
            )
            is_valid = is_number & (
                F.abs(F.try_variant_get(value, "$", "double")) < math.inf
            )
        case TimestampType():
            return parse_iso_timestamp(strict_cast_variant(value, StringType()))
        case _:
            raise ValueError(f"no JSON form is defined for {data_type.simpleString()}")
    return F.when(is_valid, F.try_variant_get(value, "$", data_type.simpleString()))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a timestamp in any ISO 8601 format with Z or a UTC offset; return null if invalid.

    ``text`` is referenced many times, so compute an expensive expression as its own column first.
    """
    return (
        F.when(text.rlike(_CASTABLE_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
        .when(
            text.rlike(_ORDINAL_OR_WEEK_DATE_PATTERN),
            _parse_calendar_timestamp(_normalize_to_calendar_date(text)),
        )
        .otherwise(_parse_calendar_timestamp(text))
    )


def _normalize_to_calendar_date(text: Column) -> Column:
    """Rewrite the ordinal or week date in ``text`` as a calendar date; null if out of range."""
    parts = [
        F.regexp_extract(text, _ORDINAL_OR_WEEK_DATE_PATTERN, group)
        for group in range(1, 7)
    ]
    year, separator, *date_fields, time = parts
    ordinal, week, weekday = (field.try_cast("int") for field in date_fields)
    # January 4 is always in ISO week 1.
    jan_4 = F.make_date(year.try_cast("int"), F.lit(1), F.lit(4))
    ordinal_date = F.date_add(jan_4, ordinal - 4)
    week_date = F.date_add(jan_4, 7 * (week - 1) + weekday - 1 - F.weekday(jan_4))
    calendar_date = F.when(F.dayofyear(ordinal_date) == ordinal, ordinal_date).when(
        F.weekofyear(week_date) == week, week_date
    )
    return F.concat(
        F.replace(calendar_date.cast("string"), F.lit("-"), separator), time
    )


def _parse_calendar_timestamp(text: Column) -> Column:
    normalized = F.regexp_replace(
        text, ISO_TIMESTAMP_PATTERN, _ISO_TIMESTAMP_REPLACEMENT
    )
    zero_filled = F.regexp_replace(normalized, ":(?=[:.])", ":00")
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zero_filled.try_cast("timestamp"))
