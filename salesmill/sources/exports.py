"""Cast CSV exports to a schema and report values that fail to parse."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    concat,
    count,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
)

from salesmill.functions.columns import as_column, concat_matching_names
from salesmill.functions.csv_fields import null_if_missing, try_cast_text
from salesmill.functions.dates import iso_date
from salesmill.sources.naming import find_declared_field

# Match only numbers that round-trip unchanged, so an id such as 007 remains a string.
_PLAIN_NUMBER_PATTERN = r"\A(?!-0\z)-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?\z"
_MAX_DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class Export:
    """An export's raw string columns (``text``) and a possibly partial target ``schema``.

    A field is unparseable if it is non-empty but cannot be cast to its type. Values are never
    rounded, dates must be yyyy-MM-dd, and NaN is treated as a missing amount.
    """

    text: DataFrame
    schema: StructType

    @classmethod
    def declared(cls, raw_df: DataFrame, schema: StructType) -> "Export":
        """Create an export with matching headers renamed to their declared column names."""
        fields = {
            header: find_declared_field(schema, header) for header in raw_df.columns
        }
        return cls(
            raw_df.toDF(*[f.name if f else header for header, f in fields.items()]),
            schema,
        )

    def inferred(self, fixed_columns: Collection[str] = ()) -> "Export":
        """Return an export with types inferred for all columns except ``fixed_columns``.

        Each column gets the first of bigint, exact decimal, date or string that fits all its
        values. Inference requires one pass over the data.
        """
        names = [name for name in self.text.columns if name not in fixed_columns]
        stats_row = self.text.agg(
            lit(0), *[_type_inference_stats(as_column(name)) for name in names]
        ).first()
        schema = StructType(
            [field for field in self.schema if field.name in fixed_columns]
        )
        for name, column_stats in zip(names, stats_row[1:]):
            schema.add(name, _infer_narrowest_type(*column_stats))
        return Export(self.text, schema)

    def checked(self) -> DataFrame:
        """Cast rows to the schema, listing each row's unparseable fields in ``bad_columns``."""
        cast_columns = [self._value(name).alias(name) for name in self.text.columns]
        presence_flags = [
            self._given(name).isNotNull() for name in self._typed_columns()
        ]
        typed_df = self.text.select(
            *cast_columns, array(*presence_flags).alias("_given")
        )
        parse_failures = {
            name: col("_given")[index] & as_column(name).isNull()
            for index, name in enumerate(self._typed_columns())
        }
        return typed_df.withColumn(
            "bad_columns", concat_matching_names(parse_failures)
        ).drop("_given")

    def faults(self) -> list[Column]:
        """Return the ``unreadable_rows`` and ``bad_columns`` aggregates over :meth:`checked`."""
        delimited_names = concat(lit(","), "bad_columns", lit(","))
        has_failures = {
            name: bool_or(delimited_names.contains(f",{name},"))
            for name in self._typed_columns()
        }
        bad_row_count = count("bad_columns").alias("unreadable_rows")
        return [bad_row_count, concat_matching_names(has_failures).alias("bad_columns")]

    def unreadable_rows(self) -> DataFrame:
        """Return the raw rows that have unparseable fields, along with their ``bad_columns``."""
        parse_failures = {
            name: self._given(name).isNotNull() & self._value(name).isNull()
            for name in self._typed_columns()
        }
        flagged_df = self.text.withColumn(
            "bad_columns", concat_matching_names(parse_failures)
        )
        return flagged_df.filter(isnotnull("bad_columns"))

    def _type(self, name: str) -> DataType:
        return self.schema[name].dataType if name in self.schema.names else StringType()

    def _typed_columns(self) -> list[str]:
        return [name for name in self.text.columns if self._type(name) != StringType()]

    def _given(self, name: str) -> Column:
        return null_if_missing(as_column(name), self._type(name))

    def _value(self, name: str) -> Column:
        return try_cast_text(self._given(name), self._type(name))


def _type_inference_stats(text: Column) -> Column:
    integer_part = substring_index(text, ".", 1)
    is_number = text.rlike(_PLAIN_NUMBER_PATTERN)
    is_long = when(
        is_number & (integer_part == text), text.try_cast("bigint")
    ).isNotNull()
    return struct(
        bool_and(when(text.isNotNull(), is_long)),
        bool_and(is_number),
        bool_and(when(text.isNotNull(), iso_date(text).isNotNull())),
        F.max(length(integer_part)),
        F.max(greatest(length(text) - length(integer_part) - 1, lit(0))),
    )


def _infer_narrowest_type(
    all_longs: bool, all_numbers: bool, all_dates: bool, integer_digits: int, scale: int
) -> DataType:
    if all_longs:
        return LongType()
    if all_numbers and integer_digits + scale <= _MAX_DECIMAL_DIGITS:
        return DecimalType(max(integer_digits + scale, 18), scale)
    return DateType() if all_dates else StringType()
