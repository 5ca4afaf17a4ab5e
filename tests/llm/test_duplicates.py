"""Worst-case tests for the optimisations in exact and near deduplication."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from salesmill.llm import visits
from salesmill.llm.corpus import read_table
from salesmill.llm.exact_dedup import deduplicate_documents
from salesmill.llm.minhash import HASHES_PER_BATCH, MinHash
from salesmill.llm.near_dedup import remove_near_duplicates
from salesmill.session import temporary_settings
from salesmill.sources.workspace import Scratch
from tests.llm.shuffles import count_rows_per_shuffle
from tests.support import collect_sorted


def test_exact_dedup_shuffles_each_text_once_per_partition_then_once_per_salt(spark):
    docs_df = spark.range(0, 3_000, numPartitions=6).selectExpr(
        "id AS doc_id", "string(id % 5) text"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        deduped_df = deduplicate_documents(docs_df, salts=2)
        assert count_rows_per_shuffle(deduped_df, "text") == [5 * 2, 5 * 6]
    assert collect_sorted(deduped_df) == [(2_995 + i, str(i)) for i in range(5)]


def test_near_dedup_shuffles_duplicate_rows_once_per_task(spark):
    text_col = lit(["the same text", " \x0b\t", None])[col("id") % 3].alias("text")
    docs_df = spark.range(0, 900, numPartitions=2).select(
        (col("id") % 3).alias("doc_id"), text_col
    )
    deduped_df = remove_near_duplicates(docs_df)
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_rows_per_shuffle(deduped_df, "row") == [3 * 2]
    assert (
        collect_sorted(deduped_df)
        == [(0, "the same text")] + [(1, " \x0b\t")] * 300 + [(2, None)] * 300
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_pruning_false_negative_rate_at_threshold_is_within_bound(threshold):
    minhash, n = MinHash(threshold), HASHES_PER_BATCH
    batch_pmf = [
        math.comb(n, m) * threshold**m * (1 - threshold) ** (n - m) for m in range(33)
    ]
    survival_probs = np.ones(1)
    for min_matches in minhash.least_matches:
        survival_probs = np.convolve(survival_probs, batch_pmf)
        survival_probs[:min_matches] = 0
    assert 1 - survival_probs.sum() <= minhash.miss_probability


def make_templated_text(page_id, num_unique_words):
    words = [
        *(f"menu{i}" for i in range(124)),
        *(f"{page_id}-{i}" for i in range(num_unique_words)),
    ]
    return " ".join(words)


def make_templated_pages():
    """Build 160-shingle pages, plus copies extended to 200 (exactly at the threshold) or 201."""
    extended_pages = [
        make_templated_text(page_id, 80 + page_id % 2) for page_id in range(40)
    ]
    return [make_templated_text(page_id, 40) for page_id in range(300)] + extended_pages


def test_hot_cell_rows_are_spread_across_salts(spark):
    assignments_df = spark.range(1_020).selectExpr("id AS node", "id DIV 1000 AS cell")
    with Scratch(spark, "sittings") as scratch:
        sizes = Counter(
            collect_sorted(
                visits.salt_hot_cells(assignments_df, 100, scratch), "cell", "sitting"
            )
        )
    assert sizes.pop((1, 0)) == 20
    assert (
        len(sizes) == 10 and sum(sizes.values()) == 1_000 and max(sizes.values()) < 150
    )
