"""A storage-agnostic interface for the tables that incremental jobs read and write.

High-water marks and range bounds are timezone-naive. They are interpreted as UTC when compared
with a timezone-aware column, so results never depend on the session time zone.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampType

from salesmill.functions.dates import to_utc_timestamp_ntz


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a microsecond-precision ``timestamp_ntz``. Plain ``lit`` would apply a time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def as_timestamp_ntz(df: DataFrame, column: str) -> Column:
    """Convert a timestamp column of ``df`` to ``timestamp_ntz``."""
    if _has_time_zone(df, column):
        return to_utc_timestamp_ntz(column)
    return col(column).cast("timestamp_ntz")


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate for values between the batch's min and max, which are computed eagerly.

    Literal bounds are pushed down to the scan, where Parquet statistics skip out-of-range files.
    """
    data_type = batch.schema[column].dataType
    bounds = batch.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return col(column).between(*[lit(bound).cast(data_type) for bound in bounds])


def _has_time_zone(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, TimestampType)


@dataclass(frozen=True)
class TimestampRange:
    """The range ``after < column <= through``. There is no lower bound if ``after`` is None."""

    column: str
    after: datetime | None
    through: datetime | None

    @property
    def is_empty(self) -> bool:
        """Whether no timestamp can fall within the range."""
        return self.through is None or (
            self.after is not None and self.through <= self.after
        )

    def contains(self, df: DataFrame) -> Column:
        """Build the range predicate for ``df``. Bounds match the column type to allow pushdown."""

        def to_literal(value: datetime | None) -> Column:
            if _has_time_zone(df, self.column):
                return lit(value and f"{value.isoformat()}Z").cast("timestamp_ltz")
            return timestamp_ntz_literal(value)

        ts = col(self.column)
        upper_cond = ts <= to_literal(self.through)
        return (
            upper_cond
            if self.after is None
            else upper_cond & (ts > to_literal(self.after))
        )


class Table(ABC):
    """A table whose rows have a last-modified timestamp."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows."""

    def exists(self) -> bool:
        """Return whether the table can be read."""
        return True

    def read_range(self, time_range: TimestampRange) -> DataFrame:
        """Return the rows whose timestamp falls within ``time_range``."""
        df = self.read()
        return df.filter(time_range.contains(df))

    def newest(self, column: str) -> datetime | None:
        """Return the maximum timestamp in ``column``, or None if it has no non-null values."""
        max_df = self.read().agg(F.max(column).alias("stamp"))
        return max_df.select(as_timestamp_ntz(max_df, "stamp")).first()[0]


@dataclass(frozen=True)
class DataFrameTable(Table):
    """A read-only source backed by any DataFrame, such as a catalog table or a file directory."""

    rows: DataFrame

    def read(self) -> DataFrame:
        return self.rows
