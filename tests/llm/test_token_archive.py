"""Check that token archives round-trip the reference tokenizer's output and that corruption is detected."""

from __future__ import annotations

import json
import string
import zlib
from itertools import accumulate, product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from scoremill.llm import token_archive
from scoremill.llm.rans import TOTAL_FREQUENCY, FrequencyTable
from scoremill.llm.tokenizing import BatchTokenizer
from tests.llm.corpus import edge_case_documents, random_text
from tests.rows import to_multiset, records

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85  　.,!\"')a1é¡漢😀<",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request) -> tuple[Tokenizer, BatchTokenizer]:
    definition = (
        Path(token_archive.default_tokenizer())
        .with_name(request.param)
        .read_text(encoding="utf-8")
    )
    return Tokenizer.from_str(definition), BatchTokenizer(definition)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(token_archive.default_tokenizer()).read_text(encoding="utf-8")


def encode_batched(
    batch_tokenizer: BatchTokenizer, texts: list[str] | list[bytes]
) -> list[list[int]]:
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def encode_with_reference(definition: str, texts: list[str]) -> list[list[int]]:
    reference_tokenizer = Tokenizer.from_str(definition)
    return [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def capture_tokenizer_inputs(definition: str, text: str) -> list[str]:
    batch_tokenizer = BatchTokenizer(definition)
    captured_inputs = []
    original_encode = batch_tokenizer._encode
    batch_tokenizer._encode = lambda texts: captured_inputs.extend(
        texts
    ) or original_encode(texts)
    assert encode_batched(batch_tokenizer, [text]) == encode_with_reference(
        definition, [text]
    )
    return captured_inputs


def write_test_archive(docs, folder: Path) -> str:
    token_archive.write_token_archive(
        docs, str(folder), token_archive.default_tokenizer(), 2, block_tokens=500
    )
    return str(folder)


@settings(max_examples=1000, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_batch_encoding_matches_reference(tokenizers, texts):
    reference_tokenizer, batch_tokenizer = tokenizers
    ids, offsets = batch_tokenizer.encode(pa.array(texts))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_does_not_change_encoding(tokenizers, monkeypatch):
    monkeypatch.setattr("scoremill.llm.tokenizing.REMEMBERED_PIECES", 50)
    reference_tokenizer, batch_tokenizer = tokenizers
    for text in (random_text(seed, 300) for seed in range(4)):
        assert (
            batch_tokenizer.encode(pa.array([text]))[0].tolist()
            == reference_tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_uncached_words_are_batched_into_few_short_inputs(definition):
    text = " ".join(map("".join, product("abcdefgh", repeat=4)))
    captured_inputs = capture_tokenizer_inputs(definition, text)
    assert len(captured_inputs) < 100
    assert max(map(len, captured_inputs)) < 1000


def test_word_is_encoded_once_regardless_of_trailing_punctuation(definition):
    captured_inputs = capture_tokenizer_inputs(
        definition, "".join(f" word{punctuation}" for punctuation in ".,-/'(=_*#")
    )
    assert "".join(captured_inputs).count("word") == 1


def test_punctuation_encoding_matches_reference(definition):
    contexts = ["", " ", "\n", " a", "7", "s", "ll", "é", "'", " ", "<|endoftext|>"]
    texts = list(map("".join, product(contexts, string.punctuation, contexts)))
    texts += ["".join(texts), " ".join(texts)]
    assert encode_batched(BatchTokenizer(definition), texts) == encode_with_reference(
        definition, texts
    )


@pytest.mark.parametrize(
    ("model", "missing", "added"),
    [
        ({}, "q", "<s>"),
        ({"end_of_word_suffix": "s"}, None, "<s>"),
        ({"continuing_subword_prefix": "s"}, None, "<s>"),
        ({}, None, "é"),
        ({}, None, "a-漢"),
    ],
)
def test_encoding_matches_reference_when_tokens_differ_from_input_bytes(
    definition, model, missing, added
):
    config = json.loads(definition) | {"added_tokens": []}
    tokens = [
        token
        for token in config["model"]["vocab"]
        if len(token) < 3 and token != missing
    ]
    config["model"] |= model | {
        "vocab": {token: n for n, token in enumerate(tokens)},
        "merges": [],
    }
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    reference_tokenizer.add_tokens([added])
    texts = [" quiet café q", " to <s> a-漢 b-漢", " end q to"]
    assert encode_batched(
        BatchTokenizer(reference_tokenizer.to_str()), texts
    ) == encode_with_reference(reference_tokenizer.to_str(), texts)


def test_invalid_utf8_does_not_shift_text_boundaries(definition):
    # These synthetic texts are deliberately corrupt: one UTF-8 character is split across the first two.
    texts = [b" one caf\xc3", b"\xa9 two three", b" four five"]
    decoded_texts = [text.decode(errors="replace") for text in texts]
    assert encode_batched(BatchTokenizer(definition), texts) == encode_with_reference(
        definition, decoded_texts
    )


def test_intermediate_blocks_use_two_bytes_per_token_id(definition):
    batch = pa.record_batch({"doc_id": [1], "text": [random_text(1, 300)]})
    (block,) = token_archive._tokenize(
        [batch], SimpleNamespace(value=definition), 2, token_archive.BLOCK_TOKENS
    )
    assert len(block["ids"][0].as_py()) == 2 * sum(block["counts"][0].as_py())


@pytest.mark.parametrize("end_id", [255, 65_536])
def test_token_ids_of_any_width_round_trip(spark, table, tmp_path, definition, end_id):
    texts = ["", "a", random_text(1, 20)]
    docs = table([(n, text, "web") for n, text in enumerate(texts)])
    token_archive.write_token_archive(
        docs, str(tmp_path), token_archive.default_tokenizer(), end_id, block_tokens=1
    )
    actual = records(
        token_archive.read_token_archive(spark, str(tmp_path)).orderBy("start")
    )
    expected = [[*ids, end_id] for ids in encode_with_reference(definition, texts)]
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in actual] == expected


@pytest.mark.parametrize(
    ("n_symbols", "alphabet"),
    [(1, 1), (700, 1), (255, 2), (257, 300), (600_001, 70_000)],
)
def test_rans_round_trips_and_compresses_close_to_entropy(n_symbols, alphabet):
    symbols = (np.random.default_rng(1).zipf(1.3, n_symbols) % alphabet).astype(
        np.uint32
    )
    counts = np.bincount(symbols)
    table = FrequencyTable.from_counts(counts)
    states, stream = table.encode(symbols)
    assert table.frequencies.sum() == TOTAL_FREQUENCY
    assert np.array_equal(table.decode(states, stream, n_symbols), symbols)
    assert 8 * stream.nbytes <= 1.02 * -np.log2(counts[symbols] / n_symbols).sum()


def test_documents_round_trip_in_doc_id_order(spark, table, tmp_path):
    rows = [
        (n * 37 % 101, random_text(n, n), "web") for n in range(101)
    ] + edge_case_documents()
    reference_tokenizer = Tokenizer.from_file(token_archive.default_tokenizer())
    actual = records(
        token_archive.read_token_archive(
            spark, write_test_archive(table(rows), tmp_path / "a b")
        ).orderBy("start")
    )
    assert to_multiset(
        (row["doc_id"], *np.frombuffer(row["ids"], "<u4")) for row in actual
    ) == to_multiset(
        (
            doc_id,
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        )
        for doc_id, text, _ in rows
    )
    assert [row["doc_id"] for row in actual] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )


def test_corruption_fails_only_the_affected_block(spark, table, tmp_path):
    folder = write_test_archive(
        table([(n, random_text(n, 50), "web") for n in range(100)]), tmp_path
    )
    checkpoints = token_archive.read_checkpoints(spark, folder)
    first_block = checkpoints.filter("start = 0").first()
    # Deliberately corrupt one byte of the first block.
    file = min(tmp_path.glob("*.rans"))
    content = bytearray(file.read_bytes())
    content[first_block.offset + first_block.length - 1] ^= 1
    file.write_bytes(content)
    assert token_archive.decode_blocks(checkpoints.filter("start > 0")).count() > 90
    with pytest.raises(PythonException, match="wrong checksum"):
        token_archive.decode_blocks(checkpoints).count()
    assert (
        len({zlib.crc32(path.read_bytes()[:100]) for path in tmp_path.glob("*.rans")})
        == 1
    )


def test_empty_table_round_trips_and_non_empty_folder_is_rejected(
    spark, table, tmp_path
):
    assert not to_multiset(
        token_archive.read_token_archive(
            spark, write_test_archive(table([]), tmp_path / "empty")
        )
    )
    with pytest.raises(FileExistsError):
        write_test_archive(table([]), tmp_path)
