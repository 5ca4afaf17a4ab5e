"""Incremental secret scanning that skips content already scanned with the same rule.

Most versions in a history, or most pages of a new crawl, have been seen before. Every text is
therefore keyed by its SHA-256, and a ledger records the findings for each such *blob* and rule
version, including clean results. A scan processes only the pairs missing from the ledger, then
joins the findings back to every row with that blob. The ledger stores offsets, never the secrets.
Everything is implemented with the DataFrame API.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    array_sort,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    element_at,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from salesmill.llm.corpus import (
    content_address,
    finished_folders,
    valid_text,
    row_struct,
    write_finished,
)
from salesmill.llm.secret_rules import RULES, SPANS_TYPE, Rule, redact
from salesmill.operators.joins import lookup_join
from salesmill.sources.workspace import Scratch, materialise

ENTRY_SCHEMA = f"blob binary, rule_version string, spans {SPANS_TYPE}"
FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# Maximum number of 16-byte rows in the Bloom filter. Sized for up to 20 million pending blobs.
FILTER_WORDS = 1 << 21


class SecretLedger:
    """A ledger folder. Each scan appends one subfolder, which is read only once it is committed.

    Scans may fail or run concurrently: at worst a pair is scanned again, with the same result.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Sequence[Rule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._location = location.rstrip("/")
        self._rules = list(dict.fromkeys(rules))
        self._versions = [rule.version for rule in self._rules]

    def entries(self) -> DataFrame:
        """Return the ``spans`` of every ``blob`` and ``rule_version`` scanned so far."""
        folders = finished_folders(self._spark, f"{self._location}/scan")
        return self._spark.read.schema(ENTRY_SCHEMA).parquet(*folders)

    def update(self, docs: DataFrame) -> None:
        """Scan each ``text`` with the rules not yet applied to it, and record the results.

        Pending blobs are identified by content hash alone, so known texts need not be shuffled.
        """
        texts = docs.select(_blob_hash(), valid_text().alias("text"))
        current_entries = self._current()
        seen = current_entries.groupBy("blob").agg(
            collect_set("rule_version").alias("seen")
        )
        with Scratch(self._spark, "due_blobs") as scratch:
            if not current_entries.isEmpty():
                fully_scanned = seen.filter(size("seen") == len(self._rules))
                scan_status = (
                    texts.select("blob").distinct().join(fully_scanned, "blob", "left")
                )
                texts = _bloom_filter_texts(
                    texts, scan_status.filter(isnull("seen")), scratch
                )
            # Duplicates are combined map-side, so a hot blob shuffles only one row per task.
            blobs = texts.dropDuplicates(["blob"]).join(seen, "blob", "left")
            write_finished(self._new_entries(blobs), f"{self._location}/scan")

    def scan(
        self, docs: DataFrame, id_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Update the ledger and return each row's ``id_columns``, ``blob`` and ``findings``.

        Each finding has a ``kind``, ``start`` and exclusive ``end`` in code points. Findings are
        sorted by start, then by rule order. A clean or null text has none.
        """
        self.update(docs)
        blob_refs = materialise(
            docs.select(row_struct(docs[list(id_columns)]), _blob_hash()), "paths"
        )
        joined = lookup_join(blob_refs, self._findings(), ["blob"], ["row"])
        findings = coalesce("findings", array().cast(FINDINGS_TYPE))
        return joined.select("row.*", "blob", findings.alias("findings"))

    def redact(self, docs: DataFrame, placeholder: str = "[REDACTED]") -> DataFrame:
        """Update the ledger and replace each finding in ``text`` with ``placeholder``.

        Clean rows are returned unchanged. ``n_chars``, if present, is set to the redacted length.
        """
        self.update(docs)
        rows = docs.select(row_struct(docs), _blob_hash(), "doc_id")
        joined = lookup_join(rows, self._findings(), ["blob"], ["doc_id"])
        has_findings = isnotnull("findings")
        row = col("row")
        redacted_text = redact(
            make_valid_utf8(row["text"]), col("findings"), placeholder
        )
        joined = joined.withColumn("text", when(has_findings, redacted_text))
        redacted_row = row.withField("text", col("text"))
        if "n_chars" in docs.columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            redacted_row = redacted_row.withField("n_chars", length)
        joined = joined.select(
            when(has_findings, redacted_row).otherwise(row).alias("row")
        )
        return joined.select("row.*")

    def _current(self) -> DataFrame:
        return self.entries().filter(col("rule_version").isin(self._versions))

    def _new_entries(self, blobs: DataFrame) -> DataFrame:
        """Scan each blob's ``text`` with the rules whose versions are not in its ``seen`` array."""
        results = [
            when(
                isnull("seen") | ~array_contains("seen", rule.version),
                struct(
                    lit(rule.version).alias("rule_version"),
                    rule.spans(col("text")).alias("spans"),
                ),
            )
            for rule in self._rules
        ]
        return blobs.select("blob", inline(array_compact(array(*results))))

    def _findings(self) -> DataFrame:
        """Return one row for each blob that has findings under the current rules."""
        rule_index = array_position(lit(self._versions), col("rule_version")).cast(
            "int"
        )
        hits = self._current().select("blob", rule_index.alias("rule"), inline("spans"))
        sorted_hits = array_sort(collect_set(struct("start", "rule", "end")))
        kinds = lit([rule.kind for rule in self._rules])
        labelled_hits = transform(
            sorted_hits,
            lambda hit: struct(
                element_at(kinds, hit["rule"]), hit["start"], hit["end"]
            ),
        )
        findings = hits.groupBy("blob").agg(
            labelled_hits.cast(FINDINGS_TYPE).alias("findings")
        )
        return materialise(findings, "findings")


def _blob_hash() -> Column:
    return content_address(valid_text()).alias("blob")


def _bloom_filter_texts(
    texts: DataFrame, pending: DataFrame, scratch: Scratch
) -> DataFrame:
    """Prefilter ``texts`` map-side with a broadcast Bloom filter of the ``pending`` blobs.

    Each blob sets four bits of one word. The false positive rate rises as the filter fills, and
    already scanned blobs that pass it are only eliminated after the shuffle.
    """
    hashed = xxhash64("blob")
    bit_positions = [
        shiftrightunsigned(hashed, shift).bitwiseAND(63) for shift in (40, 46, 52, 58)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]
    word = pmod(hashed, lit(FILTER_WORDS))
    mask = reduce(lambda a, b: a.bitwiseOR(b), bits)
    bloom_filter = scratch.materialise(
        pending.groupBy(word.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    joined = texts.withColumn("word", word).join(broadcast(bloom_filter), "word")
    return joined.filter(col("bits").bitwiseAND(mask) == mask).select(texts.columns)
