"""Strict parsers for manually entered numbers and JSON documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    json_array_length,
    lit,
    transform,
    trim,
    when,
)

_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_degrees(text: Column, limit: float) -> Column:
    """Trim and parse decimal degrees. Return null if the text is malformed or the magnitude exceeds ``limit``."""
    trimmed = trim(text)
    degrees = trimmed.try_cast("double")
    return when(trimmed.rlike(_DECIMAL) & (F.abs(degrees) <= limit), degrees)


def parse_json(text: Column, schema: str) -> Column:
    """Parse ``text`` as JSON, returning null unless the entire string is valid and matches ``schema``.

    On its own, ``from_json`` ignores trailing text, keeps partial results and accepts an object as a
    single-element array. Parsing the text as the first field of an envelope detects all three, unless
    the text injects additional fields; the array length check rejects that case. The result is a
    single-row generator, which prevents Spark from re-parsing the JSON in every filter that uses it.
    """
    envelope = from_json(
        concat(lit('{"document":'), text, lit(',"complete":true}')),
        f"document {schema}, complete boolean, corrupt string",
        _STRICT_JSON,
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1

    def extract_document(parsed: Column) -> Column:
        return when(
            parsed["complete"] & parsed["corrupt"].isNull() & is_single_value,
            parsed["document"],
        )

    return explode(transform(array(envelope), extract_document))
