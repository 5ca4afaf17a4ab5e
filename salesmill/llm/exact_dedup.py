"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: per input partition, per salted digest, and across each
digest's salts. Each partition emits one row per distinct text, and the final stage receives at
most ``salts`` rows per text. Every stage groups by the full text and uses the digest only for
partitioning, so hash collisions never merge different texts. Only the DataFrame API is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from salesmill.llm.corpus import LOW_DISK_CONF, content_address, raw_text, row_struct
from salesmill.operators.joins import lookup_join
from salesmill.session import temporary_settings
from salesmill.sources.workspace import materialise

CONTENT_COLUMNS = ["digest", "text"]

Digest = Callable[[Column], Column]


def copy_groups(
    docs_df: DataFrame, salts: int = 64, digest_fn: Digest = content_address
) -> DataFrame:
    """Assign each document to a group of exact duplicates.

    Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``. Each group
    keeps the row with the largest id, with nulls ordered first. If several rows tie, exactly one
    is marked ``kept``.
    """
    hashed_df = _select_with_digest(docs_df, digest_fn, "doc_id")
    groups_df = _aggregate_duplicates(hashed_df, col("doc_id"), col("doc_id"), salts)
    # Match members to groups by digest to avoid shuffling the texts a third time. The text stays
    # in the join key only where it is needed to resolve a digest collision.
    groups_df = groups_df.withColumn(
        "is_ambiguous", count("*").over(Window.partitionBy("digest")) > 1
    )
    groups_df = groups_df.withColumn("text", _collision_text()).withColumnRenamed(
        "winner", "keep_id"
    )
    with temporary_settings(docs_df.sparkSession, LOW_DISK_CONF):
        groups_df = materialise(groups_df, "copy_groups")
        members_df = _with_collision_text(hashed_df, groups_df)
        # Materialised row ids distinguish identical rows, both to break ties and to salt the join.
        members_df = members_df.withColumn("serial", monotonically_increasing_id())
        members_df = materialise(members_df, "copy_members")
        last_member_df = members_df.groupBy(*CONTENT_COLUMNS).agg(
            F.max(struct("doc_id", "serial")).alias("last")
        )
        groups_df = materialise(
            groups_df.join(last_member_df, CONTENT_COLUMNS), "copy_winners"
        )
    joined_df = lookup_join(members_df, groups_df, CONTENT_COLUMNS, ["serial"], "inner")
    is_kept = col("doc_id").eqNullSafe(col("keep_id")) & (
        col("serial") == col("last.serial")
    )
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def deduplicate_documents(
    docs_df: DataFrame, salts: int = 64, digest_fn: Digest = content_address
) -> DataFrame:
    """Return the rows that :func:`copy_groups` keeps, breaking ties on id with a row hash."""
    # Shuffle the text only as the grouping key. The struct field just records whether it was null.
    row_without_text = col("row").withField("text", substring(col("row")["text"], 1, 0))
    hashed_df = _select_with_digest(docs_df, digest_fn, row_struct(docs_df)).withColumn(
        "row", row_without_text
    )
    precedence = struct(col("row")["doc_id"], xxhash64(col("row").cast("string")))
    deduplicated_df = _aggregate_duplicates(hashed_df, precedence, col("row"), salts)
    restored_row = col("winner").withField(
        "text", concat(col("winner")["text"], "text")
    )
    return deduplicated_df.select(restored_row.alias("row")).select("row.*")


def _select_with_digest(
    docs_df: DataFrame, digest_fn: Digest, payload: Column | str
) -> DataFrame:
    return docs_df.select(
        digest_fn(raw_text()).alias("digest"), raw_text().alias("text"), payload
    )


def _aggregate_duplicates(
    df: DataFrame, precedence: Column, payload: Column, salts: int
) -> DataFrame:
    """Return each distinct text's ``group_size`` and highest-precedence payload (``winner``)."""
    if salts < 1:
        raise ValueError("salts must be positive")
    # Spark aggregates within each input partition and again after the shuffle. Use one salt per
    # partition so that the partial aggregation combines all of that partition's duplicates.
    df = df.withColumn("salt", spark_partition_id() % salts)
    salted_df = df.groupBy("digest", "salt", "text").agg(
        F.max(precedence).alias("precedence"),
        max_by(payload, precedence).alias("winner"),
        count("*").alias("group_size"),
    )
    return (
        salted_df.repartition("digest")
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            max_by("winner", "precedence").alias("winner"),
            F.sum("group_size").alias("group_size"),
        )
    )


def _collision_text() -> Column:
    return when(col("is_ambiguous"), col("text")).otherwise("")


def _with_collision_text(df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Replace ``text`` with an empty string, except in rows with a digest collision."""
    collisions_df = groups_df.filter("is_ambiguous").select("digest", "is_ambiguous")
    if collisions_df.isEmpty():
        return df.withColumn("text", lit(""))
    flagged_df = lookup_join(df, collisions_df.distinct(), ["digest"], ["doc_id"])
    return flagged_df.withColumn("text", _collision_text()).drop("is_ambiguous")
