"""Strict validation of registration dates. By default, cleaning sets unparseable dates to null."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from salesmill.functions.dates import iso_date, looks_like_iso_date
from salesmill.plans.shop.rules import CUSTOMERS


class UnreadableDatesError(ValueError):
    """Raised in strict mode when a customer's registration date cannot be parsed."""


def find_unreadable_registration_dates(raw_customers: DataFrame) -> DataFrame:
    """Return customers that pass cleaning but have an unparseable registration date.

    ``reason`` is ``calendar`` for a well-formed date that does not exist, otherwise ``format``.
    """
    deduplicated_df = CUSTOMERS.survivors(
        CUSTOMERS.narrow(raw_customers, ["registration_date"])
    )
    raw_date = col("registration_date").cast("string")
    is_unparseable = (
        CUSTOMERS.is_valid(deduplicated_df)
        & raw_date.isNotNull()
        & iso_date(raw_date).isNull()
    )
    return deduplicated_df.filter(is_unparseable).select(
        "customer_id",
        raw_date.alias("raw_value"),
        when(looks_like_iso_date(raw_date), "calendar")
        .otherwise("format")
        .alias("reason"),
    )


def clean_customers(
    raw_customers: DataFrame,
    processed_at: datetime | None = None,
    strict: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Clean the customers. If ``strict``, raise on any unparseable non-null registration date."""
    if strict:
        examples = find_unreadable_registration_dates(raw_customers).head(3)
        if examples:
            details = ", ".join(
                f"{row.customer_id}: {row.raw_value!r}" for row in examples
            )
            raise UnreadableDatesError(
                f"unreadable registration dates, for example {details}"
            )
    return CUSTOMERS.clean(raw_customers, processed_at, stored)
