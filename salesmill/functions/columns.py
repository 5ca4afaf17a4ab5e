"""Small helpers for naming, ordering and comparing columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, struct, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """A column name as SQL must be given it."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Take a name literally, so that headers holding dots or spaces need no quoting."""
    return col(quoted(column)) if isinstance(column, str) else column


def nulls_last_key(names: Sequence[str]) -> Column:
    """A struct that sorts like ``ORDER BY names ASC NULLS LAST`` and holds each value by name.

    Its minimum is the first row of a group, for places where a window cannot be used.
    """
    parts = []
    for index, name in enumerate(names):
        parts += [as_column(name).isNull().alias(f"_null_{index}"), as_column(name)]
    return struct(*parts)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """The names whose condition holds, in order and joined by commas; null if there is none."""
    names = concat_ws(",", *[when(holds, name) for name, holds in conditions.items()])
    return nullif(names, lit(""))


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """The first name whose condition holds; null if there is none."""
    return coalesce(*[when(holds, name) for name, holds in conditions.items()])
