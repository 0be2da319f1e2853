"""Read and write binary token id files for training, with Elias-Fano encoded document boundaries.

    write_token_files(docs, "corpus/tokens", end_id=2)
    documents = read_token_files(spark, "corpus/tokens")

`shards/` holds the files. The Parquet table `manifest/` lists them in order, with each one's global token
offset. It is written last, and only the files it lists are valid. Shard layout (little-endian):

    ids         token ids of all documents, 16-bit if the vocabulary fits and 32-bit otherwise; can be memory-mapped
    boundaries  Elias-Fano: 0, followed by the end offset of each document, in tokens
    doc ids     Elias-Fano: each non-null doc_id minus the first; documents with a null doc_id precede these
    footer      the byte sizes of the three sections, the first doc_id, the bytes per token id, and a signature

For 1,000-token documents this takes about 12 bits per boundary, compared with 64 for a plain offset table.
"""

import struct
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverstar.errors import SourceError
from coverstar.llm.batches import text_as_binary
from coverstar.llm.elias_fano import EliasFano
from coverstar.llm.tokens import encode_rows, encoder_for, broadcast_tokenizer
from coverstar.operators.ordered import RangeSlices, row_number, running_sum
from coverstar.paths import SharedPath
from coverstar.scratch import materialize, scratch_scope
from coverstar.session import shuffle_partitions
from coverstar.workers import distribute_package, get_task_filesystem

MAX_SHARD_DOCUMENTS = 1 << 20
TOKENS_PER_READ = 1 << 21
DOCUMENTS_PER_READ = 1 << 14

MANIFEST_SCHEMA = "shard bigint, file string, start bigint, n_documents bigint, n_tokens bigint, boundary_bytes bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_FOOTER = struct.Struct("<QIIqB7s")
_SIGNATURE = b"TOKEF01"


class TokenShard:
    """Random-access reader for the documents in an open shard. Only the two Elias-Fano indexes are held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_SIGNATURE):
            raise SourceError("not a complete token shard")
        id_bytes, boundary_bytes, doc_id_bytes, self._first_id, width, _ = (
            _FOOTER.unpack(footer)
        )
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._boundaries = EliasFano.from_bytes(file.read_at(boundary_bytes, id_bytes))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, id_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, number: int) -> np.ndarray:
        """Return one document's token ids, using two Elias-Fano select operations and one file read."""
        return self.ids(*self.boundaries(number, number + 1))

    def boundaries(self, start: int, end: int) -> np.ndarray:
        """Return the start offsets of the documents in [start, end), followed by the end offset of the last one."""
        return self._boundaries.take(np.arange(start, end + 1)).astype(np.int64)

    def doc_ids(self, start: int, end: int) -> list[int | None]:
        indices = np.arange(start, end) - (len(self) - self._doc_ids.count)
        non_null_ids = [
            self._first_id + offset
            for offset in self._doc_ids.take(indices[indices >= 0]).tolist()
        ]
        return [None] * (len(indices) - len(non_null_ids)) + non_null_ids

    def ids(self, start: int, end: int) -> np.ndarray:
        width = self._id_type.itemsize
        return np.frombuffer(
            self._file.read_at((end - start) * width, start * width), self._id_type
        )


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each row's full text, append `end_id`, write the ids in doc_id order, and return the manifest.

    Each task streams a doc_id range into shards, rolling over after `shard_tokens` tokens; a document
    is never split. Each task attempt uses unique file names, so a failed or speculative attempt can only
    leave orphan files that are not in the manifest. Raises FileExistsError if `folder` already has a manifest.

    A null or empty text is written as just `end_id`. Null doc_ids sort first. Rows that share a doc_id are
    all written, ordered by a hash of the text. Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, folder)
    if (root / "manifest").exists():
        raise FileExistsError(f"{root} already holds token files")
    shards_dir = str(root / "shards")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (filesystem, path) = encoder_for(tokenizer.value), get_task_filesystem(
            shards_dir
        )
        id_type = np.dtype("<u2" if max(encoder.max_id, end_id) < 1 << 16 else "<u4")
        partition_id = TaskContext.get().partitionId()
        rows = encode_rows(batches, encoder, end_id)
        for shard_index, first_row in enumerate(rows):
            file_name = (
                f"{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.tokens"
            )
            filesystem.create_dir(path)
            with filesystem.open_output_stream(
                f"{path}/{file_name}", buffer_size=1 << 20
            ) as stream:
                stats = _write_shard(
                    stream, chain([first_row], rows), id_type, shard_tokens
                )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "place": partition_id << 32 | shard_index,
                        "file": file_name,
                        **stats,
                    }
                ]
            )

    text = text_as_binary()
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        text.alias("text"),
        F.xxhash64(text).alias("tie"),
    )
    sorted_texts = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shard_schema = "place bigint, file string, n_documents bigint, n_tokens bigint, boundary_bytes bigint"
    shards = materialize(sorted_texts.mapInArrow(write_partition, shard_schema))
    with_offsets = RangeSlices.of(shards, ["place"]).window(
        shards, number=row_number(), end=running_sum("n_tokens")
    )
    with_offsets.selectExpr(
        "number - 1 AS shard",
        "file",
        "end - n_tokens AS start",
        "n_documents",
        "n_tokens",
        "boundary_bytes",
    ).write.parquet(str(root / "manifest"))
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        str(SharedPath(spark, folder) / "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with its doc_id, global token offset, token count and token ids.

    `ids` holds little-endian unsigned 32-bit integers, regardless of the width on disk.
    """
    distribute_package(spark)
    shards_dir = str(SharedPath(spark, folder) / "shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = get_task_filesystem(shards_dir)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _read_shard(TokenShard(file), entry["start"])

    manifest = read_manifest(spark, folder).repartitionById(
        shuffle_partitions(spark), F.col("shard").cast("int")
    )
    return manifest.mapInArrow(read_partition, DOCUMENT_SCHEMA)


def _write_shard(
    stream: pa.NativeFile, rows: Iterator[dict], id_type: np.dtype, shard_tokens: int
) -> dict[str, int]:
    """Write rows until the shard is full or `rows` is exhausted, and return the shard's size statistics."""
    boundaries, doc_ids = [0], []
    for row in rows:
        stream.write(row["ids"].astype(id_type).tobytes())
        boundaries.append(boundaries[-1] + len(row["ids"]))
        if row["doc_id"] is not None:
            doc_ids.append(row["doc_id"])
        if boundaries[-1] >= shard_tokens or len(boundaries) > MAX_SHARD_DOCUMENTS:
            break
    first_id = doc_ids[0] if doc_ids else 0
    codes = [
        EliasFano.encode(values).to_bytes()
        for values in (boundaries, [doc_id - first_id for doc_id in doc_ids])
    ]
    footer = _FOOTER.pack(
        boundaries[-1] * id_type.itemsize,
        *map(len, codes),
        first_id,
        id_type.itemsize,
        _SIGNATURE,
    )
    stream.write(b"".join([*codes, footer]))
    return {
        "n_documents": len(boundaries) - 1,
        "n_tokens": boundaries[-1],
        "boundary_bytes": len(codes[0]),
    }


def _read_shard(shard: TokenShard, shard_offset: int) -> Iterator[pa.RecordBatch]:
    start_doc = 0
    while start_doc < len(shard):
        bounds = shard.boundaries(
            start_doc, min(start_doc + DOCUMENTS_PER_READ, len(shard))
        )
        bounds = bounds[: np.searchsorted(bounds, bounds[0] + TOKENS_PER_READ) + 1]
        ids, end_doc = (
            shard.ids(bounds[0], bounds[-1]).astype("<u4"),
            start_doc + len(bounds) - 1,
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(shard.doc_ids(start_doc, end_doc), pa.int64()),
                "start": shard_offset + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [
                    ids[start:stop].tobytes()
                    for start, stop in pairwise(bounds - bounds[0])
                ],
            }
        )
        start_doc = end_doc
