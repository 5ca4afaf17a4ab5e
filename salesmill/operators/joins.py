"""Equi-joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, explode, lit, pmod, sequence

from salesmill.operators.skew import fits_broadcast, estimate_salt_counts


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    aliases = {key: f"_right_{index}" for index, key in enumerate(keys)}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    census: DataFrame | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row, or a few rows, per key.

    A dimension within Spark's broadcast threshold is broadcast. Otherwise, each hot key's facts
    are salted by ``spread_by`` (columns that distinguish them), with one salt bucket per sampled
    row of that key, and only the hot keys' dimension rows are replicated. Adaptive skew handling
    is not enough here: it skips joins whose dimension is already partitioned by the join key, as
    it is directly after a deduplication or an aggregation.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``census`` is a table with
    roughly the same key distribution as ``facts`` that is cheaper to scan, such as the raw input.
    ``sized_like`` is a materialised table at least as large as ``dimension`` that replaces it in
    the broadcast size check, because Spark greatly overestimates the size of join results.
    """
    keys = list(keys)
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return facts.join(broadcast(dimension), keys, how)

    sample_source = (facts if census is None else census).select(*keys, *spread_by)
    salt_counts = broadcast(estimate_salt_counts(sample_source, keys, "_slices"))
    num_salts = coalesce("_slices", lit(1))
    salted = null_safe_join(facts, salt_counts, keys, "left").withColumn(
        "_salt", pmod(F.hash(*spread_by), num_salts)
    )
    replicated = dimension.join(salt_counts, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = salted.drop("_slices").join(
        replicated.drop("_slices"), [*keys, "_salt"], how
    )
    return joined.drop("_salt")


def star_join(
    facts: DataFrame,
    dimensions: Sequence[tuple[DataFrame, str]],
    spread_by: Sequence[str] = (),
    census: DataFrame | None = None,
) -> DataFrame:
    """Denormalise a star schema by left-joining each ``(dimension, key)`` to the facts in turn.

    Each join key moves to the first column. Column name collisions fail here rather than on write.
    Without ``spread_by`` the facts are read only once and hot keys are left to adaptive execution,
    which is sufficient if the dimensions are materialised tables.
    """
    census = facts if census is None else census
    for dimension, key in dimensions:
        existing_cols = {name.lower() for name in facts.columns} - {key.lower()}
        duplicate_cols = [
            name for name in dimension.columns if name.lower() in existing_cols
        ]
        if duplicate_cols:
            raise ValueError(
                f"the table joined on {key} repeats the columns {duplicate_cols}"
            )
        if spread_by:
            facts = lookup_join(facts, dimension, [key], spread_by, census=census)
        else:
            facts = facts.join(dimension, key, "left")
    return facts
