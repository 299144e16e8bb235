"""Store token ids in Arrow IPC stream files as fixed-length sequences that a trainer can memory-map.

Documents are concatenated in ascending ``doc_id`` order, and the token stream is packed into rows:

- ``input_ids`` and ``attention_mask``: fixed-size lists. Only a file's last row is padded.
- ``documents``: the ``doc_id`` and ``offset`` of each document that starts in the row.

A document never spans two files. The Parquet table ``manifest`` lists the files in order. It is
written last, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from formbook.llm import arrays
from formbook.llm.tokenizing import Encoding
from formbook.llm.words import limit_batch_bytes
from formbook.session import get_shuffle_partitions
from formbook.sources.storage import qualify_path

_TEXT_BYTES_PER_FILE = 2**28

_FILES_SCHEMA = (
    "part int, file string, n_documents long, n_tokens long, n_sequences long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    sequence_length: int = 2048,
    max_files: int | None = None,
) -> DataFrame:
    """Tokenize ``docs`` into at most ``max_files`` files in ``folder`` and return the manifest.

    ``folder`` must be accessible from every executor, through both Spark and ``pyarrow.fs``, and must
    not already contain a manifest. A path without a scheme resolves to the cluster's default file
    system. ``max_files`` defaults to one file per 256 MiB of text, and at least one per shuffle
    partition. In the manifest, ``start`` is the number of non-padding tokens in all preceding files.

    A null or empty text is encoded as just the end-of-text token. Rows with a duplicate ``doc_id``
    are all written, ordered by a hash of their text, and rows with a null ``doc_id`` sort last.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_docs = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(max_files or _estimate_file_count(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = limit_batch_bytes(batches)
        if (first_batch := next(batches, None)) is not None:
            sequences = _pack_sequences(
                chain([first_batch], batches), encoding, sequence_length
            )
            yield _write_file(sequences, folder, first_batch["part"][0].as_py())

    preceding_files = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    start = coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    sorted_docs.mapInArrow(write_partition, _FILES_SCHEMA).withColumn(
        "start", start
    ).write.parquet(f"{folder}/manifest")
    return _read_manifest(spark, folder)


def read_token_files(
    spark: SparkSession, folder: str, with_ids: bool = True
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids``.

    ``start`` is the document's offset in the global token stream. The checksum covers the token ids,
    including the end-of-text id, as little-endian 32-bit integers. Set ``with_ids=False`` to omit
    ``ids`` when the checksums are enough to verify the files.
    """
    folder = qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for documents in _documents(
                _open_ipc_stream(f"{folder}/{entry['file']}"), entry["start"]
            ):
                yield documents if with_ids else documents.drop_columns(["ids"])

    manifest = _read_manifest(spark, folder)
    partitioned = manifest.repartitionById(max(manifest.count(), 1), "part")
    return partitioned.mapInArrow(
        read_partition,
        f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA,
    )


class TokenSequences:
    """Random access to the sequences in a folder, without Spark: ``ids, mask = sequences[i]``.

    Local files are memory-mapped, and both Arrow arrays are zero-copy views of them. Remote files
    are fetched on first access.
    """

    def __init__(self, folder: str):
        filesystem, path = _resolve_filesystem(f"{folder}/manifest")
        manifest = pq.read_table(path, filesystem=filesystem).sort_by("part")
        self._paths = [f"{folder}/{name}" for name in manifest["file"].to_pylist()]
        self._offsets = arrays.sizes_to_offsets(manifest["n_sequences"].to_numpy())
        self._opened: dict[int, pa.Table] = {}

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        file_index = int(np.searchsorted(self._offsets, index, "right")) - 1
        if file_index not in self._opened:
            self._opened[file_index] = _open_ipc_stream(
                self._paths[file_index]
            ).read_all()
        table = self._opened[file_index]
        row_index = index - self._offsets[file_index]
        return (
            table["input_ids"][row_index].values,
            table["attention_mask"][row_index].values,
        )


def _estimate_file_count(docs: DataFrame) -> int:
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    return max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(text_bytes / _TEXT_BYTES_PER_FILE),
    )


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(f"{_FILES_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def _pack_sequences(
    batches: Iterable[pa.RecordBatch], encoding: Encoding, sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and pack the ids into fixed-length rows, carrying any remainder to the next batch."""
    ids = np.empty(0, encoding.id_type)
    doc_starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in batches:
        new_ids, token_counts = encoding.encode(batch["text"])
        doc_starts = np.append(
            doc_starts, len(ids) + arrays.sizes_to_offsets(token_counts)[:-1]
        )
        ids = np.append(ids, new_ids)
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_id"]])
        if n_packed := len(ids) // sequence_length * sequence_length:
            n_docs = np.searchsorted(doc_starts, n_packed)
            yield _rows(
                ids[:n_packed], doc_ids[:n_docs], doc_starts[:n_docs], sequence_length
            )
            ids = ids[n_packed:]
            doc_ids = doc_ids[n_docs:]
            doc_starts = doc_starts[n_docs:] - n_packed
    if len(ids):
        yield _rows(ids, doc_ids, doc_starts, sequence_length)


def _rows(
    ids: np.ndarray, doc_ids: pa.Array, doc_starts: np.ndarray, sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    docs_per_row = np.bincount(
        doc_starts // sequence_length, minlength=len(padded) // sequence_length
    )
    offsets = (doc_starts % sequence_length).astype(np.int32)
    mask = np.arange(len(padded)) < len(ids)
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_length),
        "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
        "documents": arrays.make_struct_list_array(
            docs_per_row, doc_id=doc_ids, offset=offsets
        ),
    }
    return pa.record_batch(columns)


def _write_file(
    sequences: Iterator[pa.RecordBatch], folder: str, partition_id: int
) -> pa.RecordBatch:
    """Write one stream file under a name unique to this task attempt and return its manifest entry."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.arrow"
    first_batch = next(sequences)
    totals = {"n_documents": 0, "n_tokens": 0, "n_sequences": 0}
    with filesystem.open_output_stream(f"{path}/{name}") as sink:
        with pa.ipc.new_stream(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                totals["n_documents"] += len(batch["documents"].flatten())
                totals["n_tokens"] += batch["attention_mask"].flatten().true_count
                totals["n_sequences"] += len(batch)
    return pa.RecordBatch.from_pylist(
        [{"part": np.int32(partition_id), "file": name, **totals}]
    )


def _documents(
    sequences: Iterable[pa.RecordBatch], start: int
) -> Iterator[pa.RecordBatch]:
    """Unpack a file's sequences into documents. A batch's last document may continue in the next batch."""
    ids = np.empty(0, "<i4")
    doc_starts = np.empty(0, np.int64)
    doc_ids = pa.array([], pa.int64())
    for batch in sequences:
        new_docs = batch["documents"].flatten()
        sequence_length = batch["input_ids"].type.list_size
        row_starts = len(ids) + sequence_length * arrays.parent_indices(
            arrays.list_sizes(batch["documents"])
        )
        doc_starts = np.append(
            doc_starts, row_starts + new_docs.field("offset").to_numpy()
        )
        doc_ids = pa.concat_arrays([doc_ids, new_docs.field("doc_id")])
        unpadded_ids = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        ids = np.append(ids, unpadded_ids.to_numpy().astype("<i4"))
        yield _build_document_batch(ids, doc_ids[:-1], doc_starts, start)
        consumed = doc_starts[-1]
        ids = ids[consumed:]
        doc_ids = doc_ids[-1:]
        doc_starts = doc_starts[-1:] - consumed
        start = start + consumed
    yield _build_document_batch(ids, doc_ids, np.append(doc_starts, len(ids)), start)


def _build_document_batch(
    ids: np.ndarray, doc_ids: pa.Array, offsets: np.ndarray, start: int
) -> pa.RecordBatch:
    checksums = np.array([zlib.crc32(ids[a:b]) for a, b in pairwise(offsets)], np.int64)
    columns = {
        "doc_id": doc_ids,
        "start": start + offsets[:-1],
        "n_tokens": np.diff(offsets),
    }
    id_lists = pa.ListArray.from_arrays(offsets, ids)
    return pa.record_batch({**columns, "ids_crc32": checksums, "ids": id_lists})


def _open_ipc_stream(uri: str) -> pa.RecordBatchStreamReader:
    filesystem, path = _resolve_filesystem(uri)
    return pa.ipc.open_stream(filesystem.open_input_file(path))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    scheme, path = re.fullmatch(
        r"(?s)(?:([A-Za-z][\w+.-]+):(?://)?)?(.*)", uri
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(use_mmap=True), str(Path(path).absolute())
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{path}"
    )
