"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input schema.
"""

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from salesmill.llm.corpus import finished_folders, read_table, write_finished
from salesmill.llm.exact_dedup import deduplicate_documents
from salesmill.llm.near_dedup import remove_near_duplicates
from salesmill.llm.quality import QualityModel, document_statistics
from salesmill.llm.queries import pack_documents, training_labels
from salesmill.llm.secret_ledger import SecretLedger
from salesmill.session import build_session
from salesmill.sources.workspace import Scratch, materialise, create_temp_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Rows are classified on text alone, with null treated as empty. Without labels, all are kept.
    """
    features_df = document_statistics(read_table(spark, sf_dir, "documents"))
    return QualityModel.fit(features_df, training_labels(spark, sf_dir)).keep_good(docs)


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id (nulls last). Null text is treated as empty."""
    return deduplicate_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id (nulls last).

    Uses a similarity threshold of 0.8 on five-word shingles. Rows without words are always kept.
    """
    return remove_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders. No rows are dropped, and clean rows are unchanged."""
    return SecretLedger(spark, create_temp_folder(spark, "ledger")).redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every document and return each chunk with its ids and position in a sequence.

    Null or empty text produces only the end-of-text token.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each.

    Each output is deleted once the next is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                scratch = cleanup_stack.enter_context(Scratch(spark, name))
                docs = scratch.materialise(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir), final_name)


def resume(spark: SparkSession, sf_dir: str, checkpoint_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint the output of each cleaning stage in ``checkpoint_dir``.

    Completed stages are skipped, so an interrupted job loses only the stage in progress. A
    checkpoint directory must therefore not be reused for a different input.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        path_prefix = f"{checkpoint_dir}/{name}"
        if not finished_folders(spark, path_prefix):
            write_finished(stage(spark, docs, sf_dir), path_prefix)
        docs = spark.read.parquet(finished_folders(spark, path_prefix)[0])
    return final_stage(spark, docs, sf_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the pipeline on a data directory and write packed chunks to a new Parquet directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data")
    parser.add_argument("output")
    parser.add_argument(
        "--progress", help="keep each stage's documents here, and resume from them"
    )
    args = parser.parse_args(arguments)
    spark = build_session("corpus pipeline")
    packed_df = (
        resume(spark, args.data, args.progress)
        if args.progress
        else run(spark, args.data)
    )
    packed_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
