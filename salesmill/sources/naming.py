"""Map inconsistent export headers to the declared column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, StructField, StructType

from salesmill.functions.columns import as_column


def find_declared_field(schema: StructType, header: str) -> StructField | None:
    """Return the schema field matching ``header``, if any, ignoring case and punctuation."""
    return next(
        (
            field
            for field in schema
            if _normalize_name(field.name) == _normalize_name(header)
        ),
        None,
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Rename columns to their declared names in ``schema`` and cast monetary columns to decimal.

    ``aliases`` maps alternative headers to declared names. Other types are unchanged, so ids may
    remain strings. Column order and undeclared columns are preserved.
    """
    names_by_alias = {
        _normalize_name(alias): name
        for alias, name in (aliases or {}).items()
        if _normalize_name(name) not in map(_normalize_name, df.columns)
    }
    columns = []
    for header in df.columns:
        column = as_column(header)
        field = find_declared_field(
            schema, names_by_alias.get(_normalize_name(header), header)
        )
        if field and isinstance(field.dataType, DecimalType):
            column = column.try_cast(field.dataType)
        columns.append(column.alias(field.name) if field else column)
    return df.select(*columns)


def _normalize_name(name: str) -> str:
    return "".join(filter(str.isalnum, name)).lower()
