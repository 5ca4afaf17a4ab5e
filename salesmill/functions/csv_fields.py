"""Strict parsing, casting and type inference for individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and expects all files to share a header.
These expressions let a job parse each line against its own file's header and report a reason for
each rejection. All quantifiers are possessive to avoid backtracking and recursion on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType, StringType

from salesmill.functions.dates import iso_date

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A-?[0-9]++\z"
_DOUBLE = r"\A(?:-?[0-9]++(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|NaN)\z"

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "boolean")


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE), transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def null_if_missing(field: Column, data_type: DataType) -> Column:
    """Replace empty strings with null. For decimal types, also treat ``NaN`` as null."""
    null_values = ("", "NaN") if isinstance(data_type, DecimalType) else ("",)
    return when(~field.isin(*null_values), field)


def try_cast_text(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed or out of range."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DateType):
        return iso_date(text)
    if isinstance(data_type, IntegralType):
        return when(text.rlike(_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        fraction_pattern = (
            rf"(?:\.[0-9]{{1,{data_type.scale}}})?" if data_type.scale else ""
        )
        return when(
            text.rlike(rf"\A-?[0-9]++{fraction_pattern}\z"), text.try_cast(data_type)
        )
    raise ValueError(f"no strict CSV notation for {data_type.simpleString()}")


def compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the text's compatible ``INFERRED_TYPES``; aggregate with ``bit_and``."""
    int_bit, bigint_bit, double_bit, date_bit, boolean_bit = (
        1 << bit for bit in range(5)
    )
    # A failed cast throws internally, which is slow, so check the 32-bit range instead.
    number = text.try_cast("bigint")
    integer_mask = (
        when(number.between(-(2**31), 2**31 - 1), int_bit | bigint_bit | double_bit)
        .when(number.isNotNull(), bigint_bit | double_bit)
        .otherwise(double_bit)
    )
    return (
        when(text.rlike(_INTEGER), integer_mask)
        .when(text.rlike(_DOUBLE), double_bit)
        .when(iso_date(text).isNotNull(), date_bit)
        .when(text.rlike(r"\A(?i:true|false)\z"), boolean_bit)
        .when(text.isNotNull(), 0)
    )


def narrowest_type(mask: Column) -> Column:
    """Return the narrowest type name in a :func:`compatible_types_mask`, or ``string`` if none."""
    candidates = [
        when(bit_get(mask, lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    ]
    return coalesce(*candidates, lit("string"))
