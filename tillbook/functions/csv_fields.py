"""Expressions for splitting a CSV record into fields and parsing them as typed values.

Each `to_*` function returns null for text it cannot parse, so that the caller can report every
invalid value instead of failing on the first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

ISO_DATE = "yyyy-MM-dd"

# Field values treated as null, whether quoted or not.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The quantifiers are possessive so that a field of any length matches without backtracking.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_DELIMITED_FIELD_PATTERN = rf'({_OPEN_QUOTE_PATTERN}"|[^,]*+),'
_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|[^,"]*+),)*+{_OPEN_QUOTE_PATTERN}\z'
)
_VALID_QUOTING_PATTERN = rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|[^,"\n]*+),)*+\z'
_INTEGER_PATTERN = r"^ *+[+-]?\d++ *+\z"
_WHOLE_NUMBER_PATTERN = r"^[+-]?\d++(?:\.0*+)?\z"
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(_DELIMITED_FIELD_PATTERN)
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def normalize_nulls(text: Column) -> Column:
    return when(~text.isin(*NULL_MARKERS), text)


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in `text`."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def opens_quoted_field(line: Column) -> Column:
    """Check whether the first line of a record is well formed and ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_PATTERN)


def has_stray_quote(record: Column) -> Column:
    """Check whether malformed quoting makes the end of the record ambiguous to a CSV parser."""
    return (
        when(~record.contains('"'), False)
        .when(
            record.contains("\n"),
            ~concat(record, lit(",")).rlike(_VALID_QUOTING_PATTERN),
        )
        .otherwise(count_occurrences(record, '"') % 2 == 1)
    )


def is_number(text: Column) -> Column:
    """Check whether `text` is a decimal number, allowing a sign, exponent and surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def to_integer(text: Column) -> Column:
    """Parse a 64-bit integer written without a decimal point or exponent."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def _to_decimal(text: Column, decimal_type: str) -> Column:
    # Check the approximate magnitude first to avoid expanding an extreme exponent digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    numeric_text = (
        when(~is_number(text), None)
        .when(magnitude < 1e-5, "0")
        .when(magnitude < 1e19, text)
    )
    return numeric_text.try_cast(decimal_type)


def to_whole(text: Column) -> Column:
    """Parse any number whose value is a 64-bit integer, such as '1234', '1234.0' or '1.234e3'."""

    def parse_exact_integer(numeric_text: Column) -> Column:
        rounded = _to_decimal(numeric_text, "decimal(20,0)").try_cast("bigint")
        significant_digits = btrim(
            regexp_replace(numeric_text, r"[eE].*|\D", ""), lit("0")
        )
        return when(
            significant_digits == btrim(rounded.cast("string"), lit("-0")), rounded
        )

    # Wrap the rare slow path in a lambda to exclude it from codegen. Inlining it would make the
    # generated code too large for the JVM to compile.
    slow_path = transform(array(text), parse_exact_integer)[0]
    fast_path = substring_index(text, ".", 1).try_cast("bigint")
    return when(text.rlike(_WHOLE_NUMBER_PATTERN), fast_path).otherwise(slow_path)


def to_money(text: Column) -> Column:
    """A number rounded to four places, halves away from zero, if it fits decimal(18,4)."""
    return _to_decimal(text, "decimal(18,4)")


def to_day(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date using a Spark datetime pattern, dropping any time component."""
    if date_format == ISO_DATE:
        return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))
    return to_moment(text, date_format).cast("date")


def to_moment(text: Column, date_format: str) -> Column:
    """Parse a `timestamp_ntz` using a Spark datetime pattern, ignoring the session time zone."""
    # Only the time-zone-aware parser returns null on failure, so parse the text as UTC.
    utc_timestamp = try_to_timestamp(concat(text, lit(" Z")), lit(f"{date_format} X"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(utc_timestamp), epoch)


def to_text(text: Column) -> Column:
    """Return the text unchanged, without trimming."""
    return text
