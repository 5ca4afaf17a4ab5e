"""Identity resolution: link customer accounts that share contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    lower,
    when,
)

from salesmill.functions.money import coalesce_zero, total
from salesmill.functions.text import digits
from salesmill.operators.graphs import connected_components
from salesmill.operators.joins import lookup_join
from salesmill.sources.workspace import materialise


def identity_groups(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Group cleaned customers linked transitively by email or phone, and add each group's revenue.

    The group ID is its smallest customer ID. An unlinked customer forms a singleton group.
    """
    # Emails contain an @ and normalised phones contain only digits, so the two cannot collide.
    email = when(col("email").contains("@"), lower("email"))
    contacts = array_compact(array(email, digits("phone")))
    revenue = orders.groupBy("customer_id").agg(total("net_amount").alias("revenue"))
    accounts = customers.join(revenue, "customer_id", "left").select(
        "customer_id",
        coalesce_zero("revenue").alias("revenue"),
        contacts.alias("contacts"),
    )
    accounts = materialise(accounts, "accounts")

    components = connected_components(_build_contact_edges(accounts)).withColumnRenamed(
        "node", "customer_id"
    )
    members = materialise(
        components.join(accounts.drop("contacts"), "customer_id"), "members"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"),
        count("*").alias("group_size"),
        total("revenue").alias("group_revenue"),
    )
    linked = lookup_join(
        members.drop("revenue"), groups, ["component"], ["customer_id"]
    )
    return accounts.join(linked, "customer_id", "left").select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        coalesce("group_revenue", "revenue").alias("group_revenue"),
    )


def _build_contact_edges(accounts: DataFrame) -> DataFrame:
    """Link accounts sharing a contact to their smallest ID, keeping the edge count linear."""
    pairs = accounts.select(
        col("customer_id").alias("a"), explode("contacts").alias("contact")
    )
    shared_contacts = (
        pairs.groupBy("contact")
        .agg(F.min("a").alias("b"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    return lookup_join(pairs, shared_contacts, ["contact"], ["a"], how="inner").select(
        "a", "b"
    )
