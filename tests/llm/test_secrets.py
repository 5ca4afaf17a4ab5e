"""Tests for incremental scanning with the secret ledger. All credentials here are fake."""

from dataclasses import replace

import pytest

from salesmill.llm import secret_ledger
from salesmill.llm.corpus import write_finished
from salesmill.llm.secret_ledger import SecretLedger
from salesmill.llm.secret_rules import BASE_RULES
from salesmill.session import temporary_settings
from tests.llm.shuffles import count_rows_per_shuffle
from tests.support import make_df, collect_sorted

FAKE_AWS_KEY = "AKIA" + "X" * 12


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def scan(rules, *versions):
        ledger = SecretLedger(spark, str(tmp_path), rules)
        versions_df = make_df(spark, "file string, commit int, text string", versions)
        results = collect_sorted(
            ledger.scan(versions_df, ["file", "commit"]), "file", "commit", "findings"
        )
        return [row for row in results if row[2]], ledger.entries().count()

    history = [
        ("a", 1, FAKE_AWS_KEY),
        ("a", 2, "clean"),
        ("b", 2, FAKE_AWS_KEY),
        (None, None, None),
    ]
    expected = [("a", 1, [("access", 0, 16)]), ("b", 2, [("access", 0, 16)])]
    assert scan(BASE_RULES, *history) == (expected, 3 * 3)

    (tmp_path / "scan_unfinished").mkdir()
    (tmp_path / "scan_unfinished/part-0.parquet").write_bytes(b"cut off")
    history += [("c", 3, FAKE_AWS_KEY), ("c", 4, FAKE_AWS_KEY[:8])]
    expected += [("c", 3, [("access", 0, 16)])]
    assert scan(BASE_RULES, *history) == (expected, 4 * 3)

    updated_rules = [BASE_RULES[0], replace(BASE_RULES[1], min_length=8), BASE_RULES[2]]
    assert scan(updated_rules, *history) == (
        [*expected, ("c", 4, [("access", 0, 8)])],
        4 * 4,
    )


@pytest.mark.parametrize(
    ("words", "texts_moved"), [(secret_ledger.FILTER_WORDS, 200), (1, 1_000)]
)
def test_incremental_scan_shuffles_only_new_texts_unless_filter_is_saturated(
    spark, tmp_path, monkeypatch, words, texts_moved
):
    def record_shuffles_and_write(entries_df, stem):
        # Texts are shuffled in the aggregation buffer of the per-blob first() aggregate.
        with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            shuffle_counts.extend(count_rows_per_shuffle(entries_df, "first"))
        write_finished(entries_df, stem)

    shuffle_counts = []
    ledger = SecretLedger(spark, str(tmp_path), BASE_RULES[1:2])
    versions_df = spark.range(1_000).selectExpr(
        "id AS doc_id", f"concat('{FAKE_AWS_KEY} ', id) AS text"
    )
    ledger.update(versions_df.filter("doc_id < 800"))
    monkeypatch.setattr(secret_ledger, "FILTER_WORDS", words)
    monkeypatch.setattr(secret_ledger, "write_finished", record_shuffles_and_write)
    assert (
        collect_sorted(ledger.scan(versions_df), "findings")
        == [([("access", 0, 16)],)] * 1_000
    )
    assert shuffle_counts == [texts_moved] and ledger.entries().count() == 1_000
