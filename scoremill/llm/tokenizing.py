"""Tokenize batches of texts into exactly the ids defined by a ``tokenizers`` file.

Byte-level BPE never merges across pre-tokenizer boundaries, so texts are split at guaranteed boundaries and each
distinct piece is encoded once. This is many times faster than encoding every occurrence, and a long text needs no more
memory than its ids. The library's per-text overhead is about the cost of encoding a word, so pieces are concatenated
wherever that preserves the boundary between them. Other tokenizer types receive the texts unsplit.
"""

from __future__ import annotations

import json
import string
from array import array
from functools import lru_cache, partial
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from scoremill.llm.workers import concat_bytes, lengths_to_offsets, split_bytes

# Each worker caches the first short pieces it sees across batches, since these tend to be the most common.
REMEMBERED_PIECES = 1_300_000
MAX_CACHED_PIECE_BYTES = 32
PIECES_PER_TEXT = 64
TEXTS_PER_CALL = 32
# Additional control characters that may count as whitespace, plus the UTF-8 lead bytes of Unicode spaces.
_POSSIBLE_WHITESPACE_BYTES = b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3"
# Byte classes. Values below _UNSURE are whitespace, and values above it are non-whitespace.
_BLANK, _BREAK, _UNSURE, _ALPHANUMERIC, _MARK, _OTHER = range(6)


def _build_byte_class_table(added_tokens: list[bytes]) -> bytes:
    """Build a ``bytes.translate`` table that prevents splits inside an added token or the whitespace before it."""
    byte_classes = np.full(256, _OTHER, np.uint8)
    byte_classes[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
    byte_classes[list(set(string.punctuation.encode()).difference(*added_tokens))] = (
        _MARK
    )
    byte_classes[
        list(_POSSIBLE_WHITESPACE_BYTES + b"".join(token[:1] for token in added_tokens))
    ] = _UNSURE
    byte_classes[list(b"\t\n\v\f\r")] = _BREAK
    byte_classes[ord(" ")] = _BLANK
    return byte_classes.tobytes()


class BatchTokenizer:
    """Batch tokenizer that adds no special tokens and ignores the definition's truncation and padding settings."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        config = json.loads(definition)
        self._cuts_texts = _is_plain_byte_level(config)
        self._kinds = _build_byte_class_table(
            [token["content"].encode() for token in config["added_tokens"]]
        )
        self._token_bytes = _token_bytes(tokenizer) if self._cuts_texts else None
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        data, text_offsets = concat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_texts:
            self._mark_boundaries(data, text_offsets, is_boundary)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = concat_bytes(self._ids_of(split_bytes(data, boundaries)))
        return (
            ids.view(np.uint32),
            offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _mark_boundaries(
        self, data: np.ndarray, text_offsets: np.ndarray, is_boundary: np.ndarray
    ) -> None:
        """Mark safe split points in ``is_boundary``.

        The last whitespace byte before a word starts a piece, and forms its own piece unless it is a space.
        Punctuation directly after an alphanumeric byte also starts a piece.
        """
        byte_classes = self._kinds_of(data)
        is_last_whitespace = np.zeros_like(is_boundary)
        np.logical_and(
            byte_classes[:-1] < _UNSURE,
            byte_classes[1:] > _UNSURE,
            out=is_last_whitespace[:-2],
        )
        is_last_whitespace[text_offsets - 1] = False
        is_boundary |= is_last_whitespace
        is_boundary[1:] |= is_last_whitespace[:-1] & (byte_classes == _BREAK)
        is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _MARK
        )

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(bytearray(data).translate(self._kinds), np.uint8)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids packed into one binary value."""
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            list(map(self._known.get, distinct_pieces)), pa.large_binary()
        )
        is_cache_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        uncached = distinct_pieces[is_cache_miss].tolist()
        ids, offsets = (
            self._encode_apart(uncached)
            if self._token_bytes is None
            else self._encode_together(uncached)
        )
        encoded = split_bytes(ids.view(np.uint8), ids.itemsize * offsets).cast(
            cached_ids.type
        )
        self._remember(uncached, encoded)
        indices = np.arange(len(cached_ids))
        indices[is_cache_miss] = len(cached_ids) + np.arange(len(uncached))
        return (
            pa.concat_arrays([cached_ids, encoded])
            .take(indices)
            .take(dict_encoded.indices)
        )

    def _remember(self, pieces: list[bytes], ids: pa.Array) -> None:
        if len(self._known) < REMEMBERED_PIECES:
            is_cacheable = [len(piece) <= MAX_CACHED_PIECE_BYTES for piece in pieces]
            self._known.update(
                compress(
                    zip(pieces, ids.to_numpy(zero_copy_only=False), strict=True),
                    is_cacheable,
                )
            )
        while len(self._known) > REMEMBERED_PIECES:
            self._known.popitem()

    def _encode_apart(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text separately with the library, returning ids and offsets as in :meth:`encode`."""
        ids, offsets = array("I"), [0]
        for batch in batched(texts, TEXTS_PER_CALL):
            for encoding in self._encode(
                [text.decode(errors="replace") for text in batch]
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return np.frombuffer(ids, np.uint32), np.array(offsets)

    def _encode_together(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the same result as :meth:`_encode_apart`, but concatenate the pieces into fewer texts first.

        A piece that starts with a space followed by a non-whitespace byte can safely be appended to any other.
        """
        data, offsets = concat_bytes(_replace_invalid_utf8(pieces))
        first_class, second_class = (
            self._kinds_of(np.pad(data, (0, 2))[offsets[:-1] + i]) for i in (0, 1)
        )
        can_append = (
            (first_class == _BLANK) & (second_class > _UNSURE) & (np.diff(offsets) > 1)
        )
        can_append[::PIECES_PER_TEXT] = False
        content = data.tobytes()
        boundaries = [*offsets[:-1][~can_append].tolist(), len(data)]
        ids, _ = self._encode_apart(
            [content[start:end] for start, end in pairwise(boundaries)]
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


@lru_cache(maxsize=1)
def tokenizer_for(definition: str) -> BatchTokenizer:
    """Return the tokenizer for a JSON definition, reusing it and its piece cache across tasks on the same worker."""
    return BatchTokenizer(definition)


def _replace_invalid_utf8(pieces: list[bytes]) -> pa.Array:
    """Substitute the Unicode replacement character for invalid UTF-8, matching the text passed to the library."""
    try:
        return pa.array(pieces, pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(
            [piece.decode(errors="replace") for piece in pieces], pa.large_string()
        )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token of a byte-level tokenizer by id, or None if ids do not determine lengths."""
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab(with_added_tokens=False)
    if (
        not isinstance(model, BPE)
        or model.continuing_subword_prefix
        or model.end_of_word_suffix
    ):
        return None
    if not vocabulary.keys() >= set(ByteLevel.alphabet()):
        return None
    vocab_lengths = [(token_id, len(token)) for token, token_id in vocabulary.items()]
    added_lengths = [
        (token_id, len(token.content.encode()))
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    ]
    token_ids, lengths = np.array(vocab_lengths + added_lengths).T
    length_by_id = np.zeros(token_ids.max() + 1, np.int64)
    length_by_id[token_ids] = lengths
    return length_by_id if np.array_equal(length_by_id[token_ids], lengths) else None


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )
