"""Tests that only rows with duplicate keys are shuffled, using synthetic data."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, when

from salesmill.operators import repeats
from salesmill.plans.shop import reports
from salesmill.plans.shop.master import read_master
from salesmill.plans.shop.rules import ORDERS
from salesmill.sources.workspace import materialise
from tests.support import make_df, collect_sorted


def count_shuffled_rows(df):
    """Return the number of shuffle records written by an already collected DataFrame."""

    def sum_shuffle_records(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("words", [1, 1 << 20])
@pytest.mark.parametrize("key_type", ["long", "string", "decimal(20,0)"])
def test_duplicate_keys_are_never_classified_as_unique(
    spark, monkeypatch, key_type, words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    key_counts = {i * 16 + i % 16: i % 19 + 1 for i in range(-60, 60)}
    key_counts |= {
        None: 2,
        -(2**63): 2,
        2**63 - 1: 2**18,
        2**63 - 2: 1,
        5000: 8,
        5001: 1,
    }
    df = make_df(spark, "key long, copies int", key_counts.items()).select(
        col("key").cast(key_type), explode(sequence(lit(1), "copies"))
    )
    unique_counts, candidate_counts = (
        Counter(dict(collect_sorted(split_df.groupBy(col("key").cast("long")).count())))
        for split_df in repeats.split_duplicate_candidates(df, "key")
    )
    assert unique_counts + candidate_counts == key_counts
    assert all(key_counts[key] == 1 for key in unique_counts)


def test_stored_table_deduplication_shuffles_only_duplicate_candidates(spark, at_scale):
    raw_df = spark.range(4040).select((col("id") % 4000).alias("order_id"), -col("id"))
    raw_df = materialise(raw_df, "raw")
    deduplicated_df = ORDERS.survivors(raw_df, stored=True)
    assert collect_sorted(deduplicated_df) == collect_sorted(ORDERS.survivors(raw_df))
    assert 0 < count_shuffled_rows(deduplicated_df) < 1000


@pytest.mark.parametrize(
    "report", [reports.product_ranking, reports.state_running_revenue]
)
def test_sliced_customer_counts_match_unsliced_counts(
    spark, awkward_dir, monkeypatch, report
):
    monkeypatch.setattr(reports, "BYTES_PER_SLICE", 500)
    nullable_customer_id = when(col("customer_id") % 5 != 0, col("customer_id"))
    master = read_master(spark, awkward_dir).withColumn(
        "customer_id", nullable_customer_id
    )
    master = materialise(master, "master")
    assert collect_sorted(report(master, stored=True)) == collect_sorted(report(master))
