"""On-disk storage of token ids, compressed per document to allow random access.

Short documents compress poorly in isolation, so all documents share a zstandard dictionary trained
on the corpus. A store is a folder containing:

``<sha256>.zdict``
    The dictionary, named by its hash.
``frames-*.zst``
    One zstandard frame per document, in corpus order. Each frame has a checksum and stores the ids
    as little-endian unsigned integers of width ``id_bytes`` (2 if the vocabulary fits, else 4).
``index_*/``
    One Parquet row per document: ``doc_id``, ``start`` (its token offset in the corpus),
    ``n_tokens``, the frame's ``file``, ``offset`` and ``size``, ``id_bytes`` and
    ``dictionary_sha256``.

Each task attempt writes its own file. The index is written last and references only files from
successful attempts, so executor loss and speculative execution cannot corrupt a store, and an
interrupted write is safe to retry.
"""

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length
from tokenizers import Tokenizer

from salesmill.llm.arrays import lengths_to_bounds, flatten, slices_by_size, unflatten
from salesmill.llm.corpus import (
    finished_folders,
    select_id_and_text,
    sort_corpus,
    working_copies,
    write_finished,
)
from salesmill.llm.tasks import Batches, map_batches
from salesmill.llm.tokens import (
    ID_TYPE,
    broadcast_vocabulary,
    tokenise,
    tokenise_batches,
)
from salesmill.sources.workspace import list_paths, qualify_path, write_file

SHORT_DOCUMENT_BYTES = 8 << 10
IDS_PER_BATCH = 2 << 20
FRAME_SCHEMA = (
    "doc_id long, start long, n_tokens long, file string, offset long, size long"
)


class TokenStore:
    """A token store on a filesystem accessible to Spark and Arrow: mounted disk, HDFS, S3, GCS."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = qualify_path(spark, location)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        training_documents: int = 2_000,
        dictionary_bytes: int = 110 << 10,
    ) -> None:
        """Write each document's token ids, followed by ``end_id``.

        Raises ``FileExistsError`` if a completed store exists. The dictionary is trained on at most
        ``training_documents`` short documents. This sample affects only the compression ratio.
        """
        if self._finished_indexes():
            raise FileExistsError(f"{self._location} already holds a token store")
        max_id = max(end_id, *Tokenizer.from_file(tokenizer_file).get_vocab().values())
        id_bytes = 2 if max_id < 2**16 else 4
        sample_df = tokenise(
            _sample_short_documents(docs, training_documents), tokenizer_file, end_id
        )
        samples = _serialise(sample_df.toArrow()["ids"].combine_chunks(), id_bytes)
        dictionary = _train_dictionary(samples, dictionary_bytes)
        digest = hashlib.sha256(dictionary).hexdigest()
        if not list_paths(self._spark, f"{self._location}/{digest}.zdict"):
            write_file(self._spark, f"{self._location}/{digest}.zdict", dictionary)

        vocabulary = broadcast_vocabulary(docs, tokenizer_file)
        args = self._location, digest, id_bytes, vocabulary, end_id
        with working_copies(self._spark, "frames") as scratch:
            frames = map_batches(sort_corpus(docs), _write_frames, FRAME_SCHEMA, *args)
            index = _to_global_starts(scratch.materialise(frames))
            metadata_cols = {
                "id_bytes": lit(id_bytes),
                "dictionary_sha256": lit(digest),
            }
            write_finished(index.withColumns(metadata_cols), f"{self._location}/index")

    def index(self) -> DataFrame:
        """Read the offset index."""
        folders = self._finished_indexes()
        if not folders:
            raise FileNotFoundError(f"{self._location} holds no finished token store")
        return self._spark.read.parquet(folders[0])

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read ``doc_id``, ``start`` and 32-bit ``ids``, optionally filtered to ``doc_ids``.

        Only the frames of the selected documents are fetched.
        """
        index = self.index()
        if doc_ids is not None:
            index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        # The index is much smaller than the frames, so partitioning by its size gives too few tasks.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        sort_keys = "file", "offset"
        index = index.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        schema = "doc_id long, start long, ids binary"
        return map_batches(index, _read_frames, schema, self._location)

    def _finished_indexes(self) -> list[str]:
        return finished_folders(self._spark, f"{self._location}/index")


def _sample_short_documents(docs: DataFrame, max_docs: int) -> DataFrame:
    sampled = docs.sample(min(1.0, max_docs / max(docs.count(), 1)), seed=0)
    return (
        select_id_and_text(sampled)
        .filter(octet_length("text") <= SHORT_DOCUMENT_BYTES)
        .limit(max_docs)
    )


def _serialise(ids: pa.Array, id_bytes: int) -> list[bytes]:
    data, bounds = flatten(ids)
    packed_ids = data.view(ID_TYPE).astype(f"<u{id_bytes}")
    return unflatten(packed_ids, bounds // ID_TYPE.itemsize).to_pylist()


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=200, d=6).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on, so use them as a raw-content dictionary.
        return b"".join(samples)[-size:]


def _to_global_starts(frames: DataFrame) -> DataFrame:
    """Convert per-file token offsets to corpus-wide offsets. There is one file per partition."""
    totals = frames.groupBy("file").agg(F.sum("n_tokens").alias("held"))
    file_start = F.sum("held").over(Window.orderBy("file")) - col("held")
    joined = frames.join(
        broadcast(totals.select("file", file_start.alias("earlier"))), "file"
    )
    return joined.withColumn("start", col("start") + col("earlier")).select(
        frames.columns
    )


def _open_folder(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )


def _load_dictionary(location: str, digest: str) -> zstandard.ZstdCompressionDict:
    fs, folder = _open_folder(location)
    with fs.open_input_file(f"{folder}/{digest}.zdict") as file:
        content = file.read()
    if hashlib.sha256(content).hexdigest() != digest:
        raise ValueError(
            f"the dictionary of {location} is not the one that it was written with"
        )
    return zstandard.ZstdCompressionDict(content)


def _write_frames(
    batches: Batches,
    location: str,
    digest: str,
    id_bytes: int,
    vocabulary: Broadcast,
    end_id: int,
) -> Batches:
    dictionary = _load_dictionary(location, digest)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    fs, folder = _open_folder(location)
    filename = f"frames-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    token_offset = 0
    with fs.open_output_stream(f"{folder}/{filename}", compression=None) as file:
        for batch in tokenise_batches(batches, vocabulary, end_id):
            docs = _serialise(batch["ids"], id_bytes)
            frames = [compressor.compress(doc) for doc in docs]
            starts = token_offset + lengths_to_bounds(
                [len(doc) // id_bytes for doc in docs]
            )
            offsets = file.tell() + lengths_to_bounds([len(frame) for frame in frames])
            file.write(b"".join(frames))
            token_offset = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                    "file": pa.repeat(filename, len(frames)),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                }
            )


def _read_frames(batches: Batches, location: str) -> Batches:
    for batch in batches:
        for rows in slices_by_size(batch["n_tokens"].to_numpy(), IDS_PER_BATCH):
            ids = pa.array(
                list(_fetch_frames(batch[rows].to_pylist(), location)), pa.binary()
            )
            yield batch[rows].select(["doc_id", "start"]).append_column("ids", ids)


def _fetch_frames(entries: list[dict], location: str) -> Iterator[bytes]:
    fs, folder = _open_folder(location)
    for (filename, digest), group in groupby(
        entries, itemgetter("file", "dictionary_sha256")
    ):
        decompressor = zstandard.ZstdDecompressor(_load_dictionary(location, digest))
        with fs.open_input_file(f"{folder}/{filename}") as file:
            for run in _group_adjacent_frames(group):
                start, end = run[0]["offset"], run[-1]["offset"] + run[-1]["size"]
                buffer = memoryview(file.read_at(end - start, start))
                for entry in run:
                    frame = buffer[entry["offset"] - start :][: entry["size"]]
                    ids = np.frombuffer(
                        decompressor.decompress(frame), f"<u{entry['id_bytes']}"
                    )
                    yield ids.astype(ID_TYPE).tobytes()


def _group_adjacent_frames(entries: Iterator[dict]) -> list[list[dict]]:
    """Group contiguous frames so that each group can be fetched with a single range read."""
    runs, prev_end = [], None
    for entry in entries:
        if entry["offset"] != prev_end:
            runs.append([])
        runs[-1].append(entry)
        prev_end = entry["offset"] + entry["size"]
    return runs
