"""Parse JSON payload values into Spark types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

# Accepted formats. Spark's casts alone would also accept '2024' as a date and '10:30' as a time on the current date.
NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
TIME_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(?:Z|[+-]\d\d(?::?\d\d)?)?\z"
)

# Maps Spark variant types to JSON type names. All other variant types are numbers.
JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def _parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse ``text`` as an exact decimal, rounded to the scale of ``data_type``.

    The cast to double is only a range check: a huge exponent would make the decimal cast hang.
    """
    magnitude = F.abs(text.try_cast("double"))
    return F.when(magnitude < 1e-40, F.lit(0).cast(data_type)).when(
        magnitude < 1e40, text.try_cast(data_type)
    )


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is invalid.

    Numbers are rounded half away from zero. A timestamp's zone offset is dropped, not applied.
    """
    match data_type:
        case StringType():
            return text
        case DecimalType():
            return F.when(text.rlike(NUMBER_PATTERN), _parse_decimal(text, data_type))
        case LongType():
            return try_parse(text, DecimalType(38, 0)).try_cast(data_type)
        case DateType():
            return F.when(text.rlike(DATE_PATTERN), text.try_cast(data_type))
        case TimestampNTZType():
            return F.regexp_extract(text, TIME_PATTERN, 1).try_cast(data_type)
    raise TypeError(f"payload fields cannot be of type {data_type.simpleString()}")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant ``value``."""
    base_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.create_map(
        *(F.lit(name) for pair in JSON_TYPES.items() for name in pair)
    )
    return F.coalesce(
        F.try_element_at(type_map, base_type), F.when(value.isNotNull(), "number")
    )


def get_string_field(document: Column, key: str) -> Column:
    """Return the value of a top-level ``key`` if it is a JSON string, otherwise null."""
    value = F.try_variant_get(document, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return line.rlike(r"^[ \t]*\z")
