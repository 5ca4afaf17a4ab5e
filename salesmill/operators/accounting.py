"""Row counts and control totals for reconciling the stages of a job."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import ExitStack
from functools import cache, reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bitmap_count,
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from salesmill.functions.money import TOTAL, coalesce_zero, total
from salesmill.session import temporary_settings
from salesmill.sources.workspace import materialise

REVENUE_COLUMNS = ("net_amount", "total_revenue")

# This AQE rule prunes empty stages from the plan, which also drops their observed metrics.
_EXCLUDED_RULES_KEY = "spark.sql.adaptive.optimizer.excludedRules"
_PROPAGATE_EMPTY_RELATION_RULE = (
    "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
)
_BITMAP_BITS = 32_768


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


class Tally(ExitStack):
    """Context manager that observes the row count and revenue of datasets written in its block.

    A map task that is rerun after executor loss or by speculative execution is counted twice, so
    the observed partitions are tracked too. Unless each is known to have been counted exactly once,
    the metrics are recomputed in a separate job. They are therefore always exact.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self._spark = spark
        self._readings: dict[str, Callable[[], dict]] = {}

    def __enter__(self) -> "Tally":
        excluded = [
            self._spark.conf.get(_EXCLUDED_RULES_KEY, None),
            _PROPAGATE_EMPTY_RELATION_RULE,
        ]
        settings = {_EXCLUDED_RULES_KEY: ",".join(filter(None, excluded))}
        self.enter_context(temporary_settings(self._spark, settings))
        return self

    def count(self, name: str, rows: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Return ``rows`` with the standard metrics and ``extra_aggs`` observed under ``name``."""
        observation = Observation()
        aggs = [*_metric_aggs(rows), *extra_aggs]
        # Unlike a list of partition ids, these aggregates stay small for any number of partitions.
        partition_stats = {
            "_passes": F.count("_partition"),
            "_distinct": bitmap_count(
                bitmap_construct_agg(col("_partition") % _BITMAP_BITS)
            ),
            "_checksum": F.sum(F.crc32(col("_partition").cast("string"))),
        }

        def get_metrics() -> dict:
            observed = dict(observation.get)
            is_exact = _partitions_counted_once(*map(observed.pop, partition_stats))
            return observed if is_exact else rows.agg(*aggs).first().asDict()

        self._readings[name] = cache(get_metrics)
        # The lower 33 bits of this id are the row number within the partition.
        is_first_row = monotonically_increasing_id() % 2**33 == 0
        tagged = rows.withColumn("_partition", when(is_first_row, spark_partition_id()))
        partition_aggs = [expr.alias(label) for label, expr in partition_stats.items()]
        return tagged.observe(observation, *aggs, *partition_aggs).drop("_partition")

    def names(self) -> list[str]:
        """Return the names of the observed datasets."""
        return list(self._readings)

    def figures(self, name: str) -> dict:
        """Return a dataset's metrics. Call only after the dataset has been written."""
        return self._readings[name]()


def _partitions_counted_once(
    n_observed: int, n_distinct: int, checksum: int | None
) -> bool:
    """Return whether every partition is known to have been counted exactly once.

    The bitmap check works for a limited number of partitions. The checksum works for any number,
    provided that none is empty.
    """
    return n_observed == n_distinct or checksum == sum(
        crc32(b"%d" % i) for i in range(n_observed)
    )


def collect_dataset_metrics(
    datasets: Mapping[str, DataFrame], tally: Tally | None = None
) -> DataFrame:
    """Return ``row_count`` and ``revenue`` (if any) for each dataset in ``datasets`` and ``tally``.

    The metrics are materialised eagerly in one job, so later runs cannot change them.
    """
    metric_dfs = [
        df.agg(lit(name).alias("dataset"), *_metric_aggs(df))
        for name, df in datasets.items()
    ]
    if tally:
        observed = {name: tally.figures(name) for name in tally.names()}
        entries = [
            struct(lit(name), lit(metrics["row_count"]), lit(metrics["revenue"]))
            for name, metrics in observed.items()
        ]
        entry_array = array(
            *[entry.cast(metric_dfs[0].schema.toNullable()) for entry in entries]
        )
        metric_dfs.append(
            metric_dfs[0]
            .sparkSession.range(1, numPartitions=1)
            .select(inline(entry_array))
        )
    return materialise(union_all(metric_dfs), "run_summary")


def _metric_aggs(rows: DataFrame) -> list[Column]:
    revenue_cols = [column for column in REVENUE_COLUMNS if column in rows.columns]
    revenue = total(revenue_cols[0]) if revenue_cols else lit(None).cast(TOTAL)
    return [F.count(lit(1)).alias("row_count"), revenue.alias("revenue")]


def find_restated_groups(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the groups whose order count or revenue differs between two reports.

    The join ``keys`` must be non-null. A group missing from a report counts as 0 in that report.
    """
    joined = before.alias("old").join(after.alias("new"), list(keys), "full")
    compared = joined.select(
        *keys,
        coalesce("old.total_orders", lit(0)).alias("orders_before"),
        coalesce("new.total_orders", lit(0)).alias("orders_after"),
        coalesce_zero("old.total_revenue").alias("revenue_before"),
        coalesce_zero("new.total_revenue").alias("revenue_after"),
    )
    revenue_change = (col("revenue_after") - col("revenue_before")).cast(TOTAL)
    has_changed = (col("orders_before") != col("orders_after")) | (revenue_change != 0)
    return compared.filter(has_changed).withColumn("revenue_change", revenue_change)
