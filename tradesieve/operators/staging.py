"""Parse landed JSON payloads into typed trade messages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradesieve import schema
from tradesieve.functions.measures import non_null_array, make_struct
from tradesieve.functions.payload import get_string_field, try_parse

# Spark's parser reads a number as a double if it has an exponent or exceeds the maximum decimal precision.
_INEXACT_NUMBER_PATTERN = r":\s*+-?+(?:[\d.]++[eE]|[\d.]{39})"
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-])*+)(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)'

# A Unicode noncharacter, reserved for internal use. It distinguishes numbers quoted here from original strings.
_NUMBER_MARKER = "\ufdd0"


def with_document(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``document``: ``json_col`` parsed as a variant, or null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array followed by its own hash as a sentinel, which is the second element only
    if there is no trailing content. Duplicate keys in an object also fail the parse.
    """
    sentinel = F.xxhash64(json_col).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.try_variant_get("_sealed", "$[1]", "string") == sentinel
    return (
        df.withColumn("_sealed", wrapped)
        .withColumn(
            "document",
            F.when(is_single_value, F.try_variant_get("_sealed", "$[0]", "variant")),
        )
        .drop("_sealed")
    )


def with_trade_id(landed: DataFrame) -> DataFrame:
    """Add the payload's ``trade_id`` to landed rows, or null if it is not a JSON string."""
    parsed = with_document(landed, "raw_payload")
    return parsed.withColumn(
        "trade_id", get_string_field(F.col("document"), "trade_id")
    ).drop("document")


def _quote_inexact_numbers(payload: Column) -> Column:
    """Quote all numbers in ``payload`` in the rare case that any would lose precision."""
    quoted = F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    return F.when(payload.rlike(_INEXACT_NUMBER_PATTERN), quoted).otherwise(payload)


def _with_field_texts(
    landed: DataFrame, fields: StructType, aliases: Mapping[str, str]
) -> DataFrame:
    """Add ``texts``, a struct with each declared field as a string, extracted in one pass over the document."""
    string_schema = schema.build_schema(**dict.fromkeys(fields.names, schema.TEXT))
    quoted = landed.withColumn(
        "raw_payload", _quote_inexact_numbers(F.col("raw_payload"))
    )
    parsed = with_document(quoted, "raw_payload").withColumn(
        "texts", F.col("document").try_cast(string_schema)
    )
    for alias, name in sorted(aliases.items()):
        alias_value = F.col("document").try_cast(
            schema.build_schema(**{alias: schema.TEXT})
        )[alias]
        parsed = parsed.withColumn(
            "texts",
            F.col("texts").withField(
                name, F.coalesce(F.col("texts")[name], alias_value)
            ),
        )
    return parsed


def _field_text(field: StructField) -> Column:
    return F.ltrim(F.col("texts")[field.name], F.lit(_NUMBER_MARKER))


def _json_string_value(field: StructField) -> Column:
    """Return the field's value if it is a JSON string in the original payload, else null."""
    return F.when(
        ~F.col("texts")[field.name].startswith(_NUMBER_MARKER),
        get_string_field(F.col("document"), field.name),
    )


def _is_cast_failure(field: StructField) -> Column:
    return (
        _field_text(field).isNotNull()
        & try_parse(_field_text(field), field.dataType).isNull()
    )


def _cast_field(field: StructField, strict: bool) -> Column:
    value = try_parse(_field_text(field), field.dataType)
    if not strict:
        return value
    error_message = F.concat(
        F.lit(f"unreadable {field.name} in "),
        "source_file_name",
        F.lit(": "),
        _field_text(field),
    )
    return F.coalesce(
        value, F.when(_field_text(field).isNotNull(), F.raise_error(error_message))
    )


def stage_messages(
    landed: DataFrame,
    fields: StructType = schema.PAYLOAD,
    strict: bool = False,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse each landed row into a typed message: the declared ``fields``, then file name and load time.

    Keys are case-sensitive and top-level only; undeclared keys are ignored. A missing key, a JSON null or
    a non-object payload yields null. So does a failed cast, unless ``strict`` is set, in which case the
    job fails. ``aliases`` maps alternative keys to fields, as fallbacks when a field's own key is missing or null.
    """
    typed_columns = (_cast_field(field, strict).alias(field.name) for field in fields)
    return _with_field_texts(landed, fields, aliases or {}).select(
        *typed_columns, *schema.LINEAGE.names
    )


def find_cast_failures(landed: DataFrame) -> DataFrame:
    """Return one row per landed value that would fail a strict build; ``bad_text`` holds it if it is a string."""
    failures = non_null_array(
        F.when(
            _is_cast_failure(field),
            make_struct(field=field.name, bad_text=_json_string_value(field)),
        )
        for field in schema.PAYLOAD
        if field.dataType != schema.TEXT
    )
    trade_id = _field_text(schema.PAYLOAD["trade_id"]).alias("trade_id")
    return _with_field_texts(landed, schema.PAYLOAD, {}).select(
        *schema.LINEAGE.names, trade_id, F.inline(failures)
    )
