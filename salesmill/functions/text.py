"""Text normalisation. Trimming removes ASCII spaces only, unless documented otherwise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    lit,
    nullif,
    regexp_replace,
    trim,
    upper,
)

from salesmill.functions.columns import ColumnOrName, as_column

UNKNOWN = "Unknown"


def code(text: ColumnOrName) -> Column:
    """Trim and uppercase text, the canonical form for comparing statuses and regions."""
    return upper(trim(text))


def title(text: ColumnOrName) -> Column:
    """Trim text and convert each space-separated word to title case."""
    return initcap(trim(text))


def label(text: ColumnOrName) -> Column:
    """Like :func:`code`, but also trim tabs and non-breaking spaces."""
    return upper(btrim(text, lit(" \t\N{NO-BREAK SPACE}")))


def digits(text: ColumnOrName) -> Column:
    """Extract the ASCII digits, or return null if there are none."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit(""))


def is_known(text: ColumnOrName, placeholder: str = UNKNOWN) -> Column:
    """Check that the value is neither null nor exactly the placeholder. Never returns null."""
    value = as_column(text)
    return value.isNotNull() & (value != placeholder)
