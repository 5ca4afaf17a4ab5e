"""Queries that run each operator on a data folder's ``documents`` table and hash large outputs.

Vocabularies are loaded from the folder set in the TOKENIZER_DIR environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from salesmill.llm import bpe
from salesmill.llm.corpus import read_table
from salesmill.llm.exact_dedup import copy_groups
from salesmill.llm.minhash import MinHash
from salesmill.llm.near_dedup import near_copy_groups
from salesmill.llm.packing import pack
from salesmill.llm.phrase_dedup import remove_repeated_words
from salesmill.llm.quality import QualityModel, document_statistics
from salesmill.llm.secret_ledger import SecretLedger
from salesmill.llm.secret_rules import BASE_RULES
from salesmill.llm.suffix_dedup import remove_repeated_bytes
from salesmill.llm.token_store import TokenStore
from salesmill.llm.tokens import ID_TYPE, tokenise, tokenizer_file
from salesmill.sources.workspace import materialise, create_temp_folder

END_ID = 2
SEQUENCE_LENGTH = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents with the production settings, returning pieces with ids and their checksum."""
    placements = pack(
        tokenise(docs, tokenizer_file(PACKING_VOCABULARY), END_ID), SEQUENCE_LENGTH
    )
    piece_columns = (
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
    )
    return placements.select(*piece_columns, "sequence_id", "offset", "ids")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a compressed store, then read back and summarise each document."""
    store = TokenStore(spark, create_temp_folder(spark, "token_store"))
    docs = read_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_file("word_bpe_49k.json"), END_ID)
    return store.read().select(
        "doc_id", "start", _n_tokens(), crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with byte-level BPE and decode it again."""
    ranks_file = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bpe.round_trip(read_table(spark, data_dir, "documents"), ranks_file)
    return decoded.select("doc_id", _n_tokens(), _sha256("ids"), _sha256("decoded"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the held-out third of the labels."""
    statistics = document_statistics(read_table(spark, data_dir, "documents"))
    statistics = materialise(statistics, "statistics")
    model = QualityModel.fit(statistics, training_labels(spark, data_dir))
    score = model.score(col("statistics")).alias("score")
    scored = statistics.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the third held out to evaluate the classifier."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated 100-byte substrings."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        col("length").alias("n_bytes"),
        _n_removed(),
        size("removed").cast("long").alias("n_spans"),
        _sha256("kept"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The largest id in each group is kept."""
    groups = copy_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at similarity 0.85. The smallest id is kept."""
    docs = read_table(spark, data_dir, "documents")
    return near_copy_groups(docs, MinHash(threshold=0.85)).drop("digest")


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing repeated runs of 20 words."""
    cleaned = remove_repeated_words(read_table(spark, data_dir, "documents"), length=20)
    return cleaned.select(
        "doc_id", col("length").alias("n_words"), _n_removed(), _sha256("kept")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets, starting from an empty ledger."""
    ledger = SecretLedger(spark, create_temp_folder(spark, "ledger"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _n_tokens() -> Column:
    return (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")


def _n_removed() -> Column:
    zero = lit(0).cast("long")
    total = aggregate("removed", zero, lambda acc, span: acc + span.end - span.start)
    return total.alias("n_removed")


def _sha256(column: str) -> Column:
    return sha2(column, 256).alias(f"{column}_sha256")
