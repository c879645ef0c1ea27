"""Store a corpus as blocks of hashed words for n-gram counting.

One row per word would cost more to shuffle than the text itself. Instead, each block packs roughly a thousand whole
documents into a few arrays. Block IDs are stable across task retries, so corpus-wide counts can be joined back on them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from scoremill.llm.columns import null_to_empty
from scoremill.llm.workers import (
    Batches,
    rebatch_by_text_bytes,
    map_batches,
    lengths_to_offsets,
)
from scoremill.scratch import MaterializedSteps

BLOCK_TEXT_BYTES = 4 * 2**20
# SplitMix64 finalizer multiplier, used to mix the context hash before adding the next word.
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_DOCUMENT_START = np.uint64(xxhash.xxh3_64_intdigest(b"start of document"))
_DOCUMENT_END = np.uint64(xxhash.xxh3_64_intdigest(b"end of document"))


@dataclass(frozen=True)
class Corpus:
    """Materialized ``blocks``, keyed by ``block_id``, and their total word count."""

    blocks: DataFrame
    n_words: int


@dataclass(frozen=True)
class WordBlock:
    """A batch of documents: their ``labels``, their ``lengths`` and a flat array of hashed ``words``."""

    labels: pa.StructArray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def from_row(cls, row: pa.RecordBatch) -> WordBlock:
        """Decode a block from a single stored row."""
        vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), "<u8")
        codes = from_varints(np.frombuffer(row["codes"][0].as_buffer(), np.uint8))
        return cls(
            row["labels"][0].values,
            row["lengths"][0].values.to_numpy(),
            vocabulary[codes],
        )

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each document, followed by the total word count."""
        return lengths_to_offsets(self.lengths)

    @cached_property
    def documents(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def with_ends(self) -> WordBlock:
        """Return a copy with a reserved end-of-document token appended to each document."""
        return WordBlock(
            self.labels,
            self.lengths + 1,
            np.insert(self.words, self.offsets[1:], _DOCUMENT_END),
        )

    def preceding(self, values: np.ndarray, fill_value: int | np.integer) -> np.ndarray:
        """Lag ``values`` by one word within each document, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.lengths > 0]] = fill_value
        return shifted

    def grams(self, order: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram ending at each word, truncated at the start of its document."""
        if order == 1:
            return self.words
        context = self.preceding(self.grams(order - 1), _DOCUMENT_START)
        return (context ^ (context >> np.uint64(30))) * _HASH_MULTIPLIER + self.words


def store_corpus(
    steps: MaterializedSteps,
    docs: DataFrame,
    label: Column,
    block_bytes: int = BLOCK_TEXT_BYTES,
) -> Corpus:
    """Store ``text`` as word blocks with the ``label`` struct, lowercasing A-Z and splitting on ASCII whitespace."""
    texts = docs.select(label.alias("label"), null_to_empty("text").alias("text"))
    label_type = texts.schema["label"].dataType.simpleString()
    schema = f"labels array<{label_type}>, lengths array<bigint>, vocabulary binary, codes binary, n_words bigint"
    blocks = map_batches(texts, _to_blocks, schema, block_bytes=block_bytes)
    blocks_with_id = blocks.withColumn("block_id", monotonically_increasing_id())
    stored, metrics = steps.store_measured(
        blocks_with_id, bulky=True, n_words=F.sum("n_words")
    )
    return Corpus(stored, metrics["n_words"] or 0)


def _to_blocks(batches: Batches, block_bytes: int) -> Batches:
    for batch in rebatch_by_text_bytes(batches, block_bytes):
        tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
        is_word = pc.not_equal(tokens.flatten(), "")
        lengths = np.bincount(
            tokens.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(batch),
        )
        encoded = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
        vocabulary = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            "<u8",
        )
        yield pa.record_batch(
            {
                "labels": pa.ListArray.from_arrays([0, len(batch)], batch["label"]),
                "lengths": pa.ListArray.from_arrays([0, len(batch)], lengths),
                "vocabulary": [vocabulary.tobytes()],
                "codes": [to_varints(encoded.indices.to_numpy())[0].tobytes()],
                "n_words": [len(encoded)],
            }
        )


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints and return the bytes and offsets. Encodings can be concatenated."""
    widths = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    offsets = lengths_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode the bytes produced by :func:`to_varints`, reading each varint backwards from its last byte."""
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | (data[positions] & 127)
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values
