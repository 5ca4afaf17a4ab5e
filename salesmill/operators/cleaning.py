"""Rule-driven cleaning of a raw table.

Each table's rules are defined once. Batch cleaning, streams, merges and the quality checks that
explain dropped rows all share that definition, so they stay consistent.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit

from salesmill.functions.columns import as_column, first_matching_name
from salesmill.operators.ranking import first_per_key, flag_first
from salesmill.operators.repeats import split_duplicate_candidates

KEPT = "kept"


@dataclass(frozen=True)
class Check:
    """A validation rule for one raw column. False or null drops the row with reason ``outcome``."""

    outcome: str
    column: str
    passes: Callable[[Column], Column]


@dataclass(frozen=True)
class CleaningRules:
    """Rules to deduplicate, validate, normalise and timestamp one raw table, in that order.

    Deduplication runs first, so a key is dropped if its retained row is invalid, even if a valid
    duplicate existed. Columns not referenced by any rule pass through unchanged.
    """

    table: str
    key: str
    required: Sequence[str]
    checks: Sequence[Check]
    stamp: str
    defaults: Mapping[str, str] = field(default_factory=dict)
    normalisers: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)

    def clean(
        self,
        raw_df: DataFrame,
        processed_at: datetime | None = None,
        stored: bool = False,
    ) -> DataFrame:
        """Return one valid, normalised row per key, timestamped ``processed_at`` (default: now).

        Set ``stored`` for a materialised table: it is scanned more than once so that only
        potential duplicates are shuffled.
        """
        missing = [name for name in self.tested_columns() if name not in raw_df.columns]
        if missing:
            raise ValueError(f"{self.table} lacks the columns {missing}")
        deduped_df = self.survivors(raw_df, stored)
        return self.normalise(
            deduped_df.filter(self.is_valid(deduped_df)), processed_at
        )

    def tested_columns(self) -> list[str]:
        """Return the columns used to validate a row."""
        return [self.key, *self.required, *(check.column for check in self.checks)]

    def narrow(self, raw_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Prune trailing raw columns that cannot affect the rules or ``keep_cols``.

        Duplicates are sorted by their columns from left to right, so a later column only breaks
        ties on all earlier ones. The optimiser cannot infer this and would shuffle every column.
        """
        last_index = max(
            raw_df.columns.index(name) for name in (*self.tested_columns(), *keep_cols)
        )
        return raw_df.drop(*raw_df.columns[last_index + 1 :])

    def survivors(self, raw_df: DataFrame, stored: bool = False) -> DataFrame:
        """Deduplicate to one raw row per non-null key."""
        keyed_df = raw_df.filter(col(self.key).isNotNull())
        if not stored:
            return first_per_key(keyed_df, [self.key])
        unique_df, candidates_df = split_duplicate_candidates(keyed_df, self.key)
        return unique_df.union(first_per_key(candidates_df, [self.key]))

    def is_complete(self, raw_df: DataFrame) -> Column:
        """Return whether all required columns have a value. NaN counts as missing."""
        float_cols = {
            name for name, dtype in raw_df.dtypes if dtype in ("float", "double")
        }
        conditions = [col(name).isNotNull() for name in (self.key, *self.required)]
        conditions += [~isnan(name) for name in self.required if name in float_cols]
        return reduce(operator.and_, conditions)

    def is_valid(self, raw_df: DataFrame) -> Column:
        """Return whether a raw row passes all row-level rules. The result is never null."""
        return reduce(
            operator.and_, map(_passes, self.checks), self.is_complete(raw_df)
        )

    def normalise(
        self, df: DataFrame, processed_at: datetime | None = None
    ) -> DataFrame:
        """Fill defaults, normalise and rename the columns that exist, and add the timestamp."""
        existing_cols = set(df.columns)
        exprs = {
            name: coalesce(name, lit(default))
            for name, default in self.defaults.items()
            if name in existing_cols
        }
        for name, normaliser in self.normalisers.items():
            if name in existing_cols:
                exprs[name] = normaliser(as_column(exprs.get(name, name)))
        exprs[self.stamp] = lit(processed_at or datetime.now(timezone.utc))
        return df.withColumns(exprs).withColumnsRenamed(dict(self.renames))

    def outcomes(self, raw_df: DataFrame) -> DataFrame:
        """Add ``outcome`` to a materialised table: each row's first failed rule, or ``KEPT``."""
        drop_reason = first_matching_name(
            {
                "null_key": col(self.key).isNull(),
                "repeat": ~col("_survives"),
                "missing_value": ~self.is_complete(raw_df),
                **{check.outcome: ~_passes(check) for check in self.checks},
            }
        )
        outcome = coalesce(drop_reason, lit(KEPT)).alias("outcome")
        return flag_first(raw_df, self.key, "_survives").select(
            *map(as_column, raw_df.columns), outcome
        )


def _passes(check: Check) -> Column:
    return coalesce(check.passes(col(check.column)), lit(False))
