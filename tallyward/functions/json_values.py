"""Strict JSON parsing.

`from_json` returns partial results for malformed records and coerces values to the declared type.
That is unsafe for audit and billing data, so the entire string is parsed into a variant, and a field
is extracted only if it has the declared type. A schema maps field names to this module's reader functions.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyward.functions.columns import ColumnOrName, let

JsonSchema = Mapping[str, Callable[[Column], Column]]

# Without this setting, a duplicate key anywhere in a document makes the entire document fail to parse.
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?\z"


def parse(json_text: ColumnOrName) -> Column:
    """Parse a string into a variant, returning null unless it is exactly one complete JSON value.

    Spark ignores trailing content after the first value. To detect it, the input is wrapped in an array
    whose second element must be a sentinel: the input's own hash, which the input cannot feasibly contain.
    """
    sentinel = F.xxhash64(json_text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    return let(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "string") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def members(value: Column, schema: JsonSchema) -> Column:
    """Extract the schema's fields into a struct, or return null if the value is not a JSON object."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in schema)
    return let(
        value.try_cast(f"struct<{fields_ddl}>"),
        lambda parsed: F.when(
            parsed.isNotNull(),
            F.struct(
                *(reader(parsed[name]).alias(name) for name, reader in schema.items())
            ),
        ),
    )


def parse_object_array(value: Column, schema: JsonSchema) -> Column:
    """Extract the schema's fields from each element, or return null if the value is not an array of objects."""
    return let(
        F.transform(
            value.try_cast("array<variant>"), lambda element: members(element, schema)
        ),
        lambda parsed: F.when(
            F.forall(parsed, lambda element: element.isNotNull()), parsed
        ),
    )


def parse_to_columns(json_text: ColumnOrName, schema: JsonSchema) -> Column:
    """Expand JSON into one column per schema field when selected. All columns are null for malformed input.

    This is a Spark generator, so downstream filters cannot be pushed below it and cause repeated parsing.
    """
    return F.inline_outer(F.array(members(parse(json_text), schema)))


def text(value: Column) -> Column:
    """Return strings unchanged and serialize other values as JSON."""
    return value.try_cast("string")


def string(value: Column) -> Column:
    return _cast_if_type(value, "STRING")


def integer(value: Column) -> Column:
    return _cast_if_type(value, "BIGINT")


def boolean(value: Column) -> Column:
    return _cast_if_type(value, "BOOLEAN")


def number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def iso_time(value: Column) -> Column:
    """Parse an ISO 8601 timestamp without a time zone."""
    return F.when(
        text(value).rlike(_ISO_TIMESTAMP_PATTERN), text(value).try_cast("timestamp_ntz")
    )


def text_list(value: Column) -> Column:
    return value.try_cast("array<string>")


def _cast_if_type(value: Column, type_name: str) -> Column:
    return F.when(F.schema_of_variant(value) == type_name, value.try_cast(type_name))
