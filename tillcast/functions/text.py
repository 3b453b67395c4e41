"""String validation and formatting expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    from_json,
    get,
    lit,
    sha2,
    size,
    when,
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regex. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Null input gives false.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array whose second element must be a sentinel holding the text's digest, which
    the text itself can't contain.
    """
    digest = sha2(text, 256)
    wrapped = concat(lit("["), text, lit(',{"text_digest":"'), digest, lit('"}]'))
    elements = from_json(wrapped, "array<struct<text_digest: string>>", _STRICT_JSON)
    is_single_object = (size(elements) == 2) & get(elements, 0).isNotNull()
    return is_single_object & get(elements, 1).text_digest.eqNullSafe(digest)


def plain_number(value: Column) -> Column:
    """Format a double in full, without scientific notation: 12345678.5, not 1.23456785E7."""
    text = value.cast("string")
    fixed_point = call_function("format_number", value, lit("0.0" + "#" * 40))
    return when(text.contains("E"), fixed_point).otherwise(text)
