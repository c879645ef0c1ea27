"""Store the token ids of a corpus in entropy-coded binary files that can be decoded in parallel.

All numbers are little-endian. Each ``NAME.rans`` file has this layout::

    header       "RANS", version (u32), table size in bytes (u32), CRC-32 of the table (u32)
    table        deflated frequency of each id (u32); computed over the whole corpus and identical in every file
    blocks       per block: document, token and lane counts (u32 each), CRC-32 of the ids as u32, CRC-32 of the body;
                 body: lane states (u64); each document's id (i64), id validity flag (u8) and length (u32);
                 the encoded stream (u32)
    checkpoints  per block: offset, size in bytes and token count (u64 each)
    trailer      block count (u32), CRC-32 of the checkpoints (u32), "RANS"

Blocks contain whole documents and depend only on the frequency table. Reading the files in name order yields the
documents in id order.
"""

from __future__ import annotations

import logging
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from scoremill.llm import files
from scoremill.llm.columns import null_to_empty
from scoremill.llm.rans import FrequencyTable
from scoremill.llm.tokenizing import tokenizer_for
from scoremill.llm.workers import (
    Batches,
    rebatch_by_text_bytes,
    balanced_slices,
    map_batches,
    map_records,
    lengths_to_offsets,
    iter_single_row_batches,
    split_bytes,
)
from scoremill.operators.sequences import LookBack
from scoremill.scratch import materialize, temporary_steps

log = logging.getLogger(__name__)

MAGIC = b"RANS"
VERSION = 1
BLOCK_TOKENS = 2**20
TOKENIZE_BATCH_BYTES = 8 * 2**20
_HEADER = struct.Struct("<4sIII")
_BLOCK_HEADER = struct.Struct("<IIIII")
_CHECKPOINT = struct.Struct("<QQQ")
_TRAILER = struct.Struct("<II4s")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def write_token_archive(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and write the archive to an empty folder; return one row per file.

    Null or empty texts are encoded as just ``end_id``, and a text longer than ``block_tokens`` produces an oversized
    block. Duplicate rows are preserved. Rows are sorted by id, nulls first, with ties broken by a hash of the text.
    Extra columns are ignored, and empty input writes no files.
    """
    spark = docs.sparkSession
    output_dir = files.create_output_folder(spark, folder)
    log.info("writing token files to %s", output_dir)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "documents binary, ids binary, id_type string, symbols array<int>, counts array<bigint>"
    tokenized = map_batches(
        sorted_texts,
        _tokenize,
        schema,
        definition=definition,
        end_id=end_id,
        limit=block_tokens,
    )
    with temporary_steps(spark) as steps:
        blocks = steps.store(
            tokenized.withColumn("block_id", monotonically_increasing_id()), bulky=True
        )
        staged_files = map_batches(
            blocks.select("block_id", "documents", "ids", "id_type"),
            _write_files,
            "draft string, name string, n_blocks bigint, n_tokens bigint, n_bytes bigint",
            folder=output_dir,
            table=_build_frequency_table(blocks),
        )
        return files.publish(steps, staged_files, output_dir)


def read_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per block with its location, ``n_tokens`` and global token offset ``start``."""
    schema = "path string, offset bigint, length bigint, n_tokens bigint"
    checkpoints = materialize(
        map_records(
            files.list_files(spark, folder, "*.rans"), _read_file_checkpoints, schema
        )
    )
    return LookBack([], ["path", "offset"], sums={"start": col("n_tokens")}).in_ranges(
        checkpoints
    )


def decode_blocks(checkpoints: DataFrame) -> DataFrame:
    """Decode any subset of :func:`read_checkpoints` rows into documents, with ``ids`` as little-endian uint32 values.

    Only the byte ranges of the selected blocks are read. A checksum mismatch fails the job.
    """
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(files.partition_read_ranges(checkpoints), _decode, schema)


def read_token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents from an archive, in the format returned by :func:`decode_blocks`."""
    return decode_blocks(read_checkpoints(spark, folder))


def _tokenize(
    batches: Batches, definition: Broadcast, end_id: int, limit: int
) -> Batches:
    # Disable tokenizer parallelism because Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for batch in rebatch_by_text_bytes(batches, TOKENIZE_BATCH_BYTES):
        ids, offsets = tokenizer_for(definition.value).encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        documents = np.empty(len(batch), _DOCUMENT)
        documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
        documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        documents["length"] = np.diff(offsets)
        for doc_slice in balanced_slices(np.diff(offsets), limit):
            block_tokens = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            counts = np.bincount(block_tokens)
            symbols = np.flatnonzero(counts).astype(np.int32)
            # Blocks are materialized until the frequency table is built, so downcast to reduce compression and copying.
            packed = block_tokens.astype(np.min_scalar_type(symbols[-1]))
            block = {
                "documents": documents[doc_slice].tobytes(),
                "ids": packed.tobytes(),
                "id_type": packed.dtype.str,
            }
            yield pa.RecordBatch.from_pylist(
                [block | {"symbols": symbols, "counts": counts[symbols]}]
            )


def _build_frequency_table(blocks: DataFrame) -> FrequencyTable:
    """Build the corpus frequency table. The driver collects one row per distinct id, bounded by the vocabulary size."""
    totals = (
        blocks.select(inline(arrays_zip("symbols", "counts")))
        .groupBy("symbols")
        .sum("counts")
        .toArrow()
    )
    symbols, counts = (column.to_numpy() for column in totals.columns)
    return FrequencyTable.from_counts(np.bincount(symbols, counts))


def _write_files(batches: Batches, folder: str, table: FrequencyTable) -> Batches:
    """Write one file per run of consecutive blocks, named after the first block id."""
    packed_table = zlib.compress(table.frequencies.astype("<u4").tobytes())
    indexed_blocks = (
        (row["block_id"][0].as_py(), i, row)
        for i, row in enumerate(iter_single_row_batches(batches))
    )
    for _, file_blocks in groupby(
        indexed_blocks, key=lambda block: block[0] - block[1]
    ):
        first_block = next(file_blocks)
        filename, checkpoints = f"tokens-{first_block[0]:016x}.rans", []
        with files.drafted(folder) as (file, staged_file):
            file.write(
                _HEADER.pack(
                    MAGIC, VERSION, len(packed_table), zlib.crc32(packed_table)
                )
                + packed_table
            )
            for _, _, row in chain([first_block], file_blocks):
                ids = np.frombuffer(
                    row["ids"][0].as_buffer(), row["id_type"][0].as_py()
                ).astype("<u4")
                block = _encode_block(table, row["documents"][0].as_py(), ids)
                checkpoints.append((file.tell(), len(block), len(ids)))
                file.write(block)
            block_index = b"".join(
                _CHECKPOINT.pack(*checkpoint) for checkpoint in checkpoints
            )
            file.write(
                block_index
                + _TRAILER.pack(len(checkpoints), zlib.crc32(block_index), MAGIC)
            )
            stats = {
                "n_blocks": len(checkpoints),
                "n_tokens": sum(n for *_, n in checkpoints),
                "n_bytes": file.tell(),
            }
        yield pa.RecordBatch.from_pylist(
            [{"draft": staged_file, "name": filename} | stats]
        )


def _encode_block(table: FrequencyTable, documents: bytes, ids: np.ndarray) -> bytes:
    states, stream = table.encode(ids)
    body = states.astype("<u8").tobytes() + documents + stream.astype("<u4").tobytes()
    n_documents = len(documents) // _DOCUMENT.itemsize
    return (
        _BLOCK_HEADER.pack(
            n_documents, len(ids), len(states), zlib.crc32(ids), zlib.crc32(body)
        )
        + body
    )


def _decode_block(
    table: FrequencyTable, block: bytes, location: str
) -> tuple[np.ndarray, np.ndarray]:
    n_documents, n_tokens, n_lanes, ids_checksum, body_checksum = (
        _BLOCK_HEADER.unpack_from(block)
    )
    body = _verify_checksum(block[_BLOCK_HEADER.size :], body_checksum, location)
    states = np.frombuffer(body, "<u8", n_lanes)
    documents = np.frombuffer(body, _DOCUMENT, n_documents, states.nbytes)
    stream = np.frombuffer(body[states.nbytes + documents.nbytes :], "<u4")
    return documents, _verify_checksum(
        table.decode(states, stream, n_tokens).astype("<u4", copy=False),
        ids_checksum,
        location,
    )


def _verify_checksum[Content](
    content: Content, checksum: int, location: str
) -> Content:
    if zlib.crc32(content) != checksum:
        raise ValueError(f"wrong checksum of {location}")
    return content


def _read_file_checkpoints(listed: Iterable[dict]) -> Iterator[dict]:
    for path in map(itemgetter("path"), listed):
        with files.open_input_file(path) as file:
            index_end = file.size() - _TRAILER.size
            n_blocks, checksum, magic = _TRAILER.unpack(
                files.read_range(file, index_end, _TRAILER.size)
            )
            if magic != MAGIC:
                raise ValueError(f"{path} is no complete token file")
            block_index = files.read_range(
                file,
                index_end - n_blocks * _CHECKPOINT.size,
                n_blocks * _CHECKPOINT.size,
            )
        for offset, length, n_tokens in _CHECKPOINT.iter_unpack(
            _verify_checksum(block_index, checksum, f"the end of {path}")
        ):
            yield {
                "path": path,
                "offset": offset,
                "length": length,
                "n_tokens": n_tokens,
            }


def _read_frequency_table(file: pa.NativeFile, path: str) -> FrequencyTable:
    magic, version, length, checksum = _HEADER.unpack(
        files.read_range(file, 0, _HEADER.size)
    )
    if (magic, version) != (MAGIC, VERSION):
        raise ValueError(f"{path} is no token file of version {VERSION}")
    packed_table = _verify_checksum(
        files.read_range(file, _HEADER.size, length), checksum, f"the table of {path}"
    )
    return FrequencyTable(
        np.frombuffer(zlib.decompress(packed_table), "<u4").astype(np.uint64)
    )


def _decode(batches: Batches) -> Batches:
    checkpoints = chain.from_iterable(batch.to_pylist() for batch in batches)
    for path, file_checkpoints in groupby(checkpoints, key=itemgetter("path")):
        with files.open_input_file(path) as file:
            table = _read_frequency_table(file, path)
            for offset, length, start in map(
                itemgetter("offset", "length", "start"), file_checkpoints
            ):
                block = files.read_range(file, offset, length)
                documents, ids = _decode_block(
                    table, block, f"the block at {offset} of {path}"
                )
                offsets = lengths_to_offsets(documents["length"])
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=~documents["has_id"]
                        ),
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": split_bytes(ids.view(np.uint8), ids.itemsize * offsets),
                    }
                )
