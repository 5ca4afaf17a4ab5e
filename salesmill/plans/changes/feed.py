"""Apply a change data capture (CDC) feed to a snapshot, or build a version history from it.

Each change has the ``FEED_COLUMNS`` followed by the full row after the write, or only the key for a
delete. Changes are ordered by ``committed_at``, then ``change_id``, and may be duplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct

from salesmill.operators.ordered import with_window_columns
from salesmill.operators.ranking import first_per_key
from salesmill.sources.stored import StoredTable

COMMIT_ORDER = ("committed_at", "change_id")
FEED_COLUMNS = (*COMMIT_ORDER, "is_delete")


def get_latest_changes(changes: DataFrame, key: str = "sale_id") -> DataFrame:
    """Return the latest change for each key, which fully determines its current state."""
    return first_per_key(changes, [key], [desc(name) for name in COMMIT_ORDER])


def apply_changes(
    snapshot: DataFrame, changes: DataFrame, key: str = "sale_id"
) -> DataFrame:
    """Apply the changes to the snapshot, treating all of them as newer than the snapshot."""
    latest_changes = get_latest_changes(changes, key)
    upserts = latest_changes.filter(~col("is_delete")).drop(*FEED_COLUMNS)
    return snapshot.join(changes.select(key).distinct(), key, "left_anti").unionByName(
        upserts
    )


def write_changes(target: StoredTable, latest_changes: DataFrame) -> None:
    """Upsert or delete rows in a stored table, given only the latest change for each key."""
    target.merge(latest_changes.drop(*COMMIT_ORDER), removed="is_delete")


def merge_changes(
    target: StoredTable, changes: DataFrame, key: str = "sale_id"
) -> None:
    """Merge the changes into a stored copy of the source, writing only the changed rows.

    The table tracks each key's latest commit, including deletes, so merges are idempotent and
    batches of the feed can be applied in any order.
    """
    latest = get_latest_changes(changes, key).withColumn(
        "_commit", struct(*COMMIT_ORDER)
    )
    target.merge(latest.drop(*COMMIT_ORDER), removed="is_delete", version="_commit")


def version_history(
    snapshot: DataFrame, changes: DataFrame, key: str = "sale_id"
) -> DataFrame:
    """Build an SCD Type 2 history with a version number and validity period for each row version.

    Snapshot rows have a null ``valid_from``. Deletes close the prior version without adding one.
    """
    events = snapshot.withColumn("is_delete", lit(False)).unionByName(
        changes.distinct(), allowMissingColumns=True
    )
    versions = with_window_columns(
        events,
        [key],
        COMMIT_ORDER,
        sums={"version_no": (~col("is_delete")).cast("int")},
        following={"valid_to": "committed_at"},
    )
    return versions.filter(~col("is_delete")).select(
        *snapshot.columns,
        col("version_no").cast("int"),
        col("committed_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )
