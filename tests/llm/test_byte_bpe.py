"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col, lit, unhex

from cohortkit.llm import jobs, piece_model
from cohortkit.llm.byte_bpe import SPLIT_PATTERN, ByteBpeTokenizer
from cohortkit.runtime import local_table
from tests.llm.corpora import make_edge_case_documents, table, with_conflicting_columns
from tests.support import physical_plan, rows, read_arrow_table

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return jobs.default_tokenizer(spark)


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def encoded(tokenizer, texts):
    return (
        piece_model.Encoder(tokenizer.model, tokenizer.pattern)
        .encode(pa.array(texts))
        .to_pylist()
    )


def test_sample_digests_match_tiktoken(spark, sample_dir, expected_ids):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    result_df = jobs.token_digests(spark, sample_dir)
    assert physical_plan(result_df).count("round_trip(") == 1
    assert rows(result_df) == [
        compute_digests(*doc)
        for doc in rows(
            read_arrow_table(sample_dir, "documents").select(["doc_id", "text"])
        )
    ]


def test_mixed_scripts_and_whitespace_match_tiktoken(tokenizer, expected_ids):
    whitespace = " \t\n\r\x0b\x1c\x1f\x85\xa0\u2003\u2028\u200b\ufeff"
    fragments = [*whitespace, *"▁\0'é\u0301²٣漢🙂Ā", "  ", "'s", "'LL", "<unk>", "aaa"]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>", "12", " the"], k=12))
        for _ in range(3_000)
    ]
    assert encoded(tokenizer, texts) == list(map(expected_ids, texts))


def test_all_vocabulary_tokens_match_tiktoken(tokenizer, expected_ids, monkeypatch):
    monkeypatch.setattr(piece_model, "MAX_REMEMBERED", 100)
    tokens = (
        piece_model.Decoder(tokenizer.model)
        .decode(pa.array([[i] for i in range(50_256)]))
        .to_pylist()
    )
    texts = [
        token.decode(errors="ignore") * n_repeats
        for token in tokens
        for n_repeats in (1, 2)
    ]
    assert encoded(tokenizer, texts) == list(map(expected_ids, texts))


def test_token_unreachable_by_merges_requires_full_match():
    assert encoded(
        ByteBpeTokenizer.from_tokens([*BYTE_TOKENS, b"abc"]), ["abc", "abcd"]
    ) == [[256], list(b"abcd")]


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_edge_case_rows_round_trip(spark, tokenizer, expected_ids, docs):
    encoded_df = with_conflicting_columns(table(spark, docs)).withColumn(
        "ids", tokenizer.encode(col("text"))
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in docs
    ]
    assert rows(
        encoded_df.select("doc_id", "ids", tokenizer.decode(col("ids")))
    ) == rows(expected)
    round_trip_df = table(spark, docs).withColumn(
        "tokens", tokenizer.round_trip(col("text"))
    )
    assert rows(round_trip_df.select("doc_id", "tokens.*")) == rows(expected)


def test_packed_ids_are_little_endian(spark):
    packed = ByteBpeTokenizer.from_tokens([*BYTE_TOKENS, b"ab"]).encode(
        lit("ab!"), packed=True
    )
    assert spark.range(1).select(packed).first()[0] == b"\0\1\0\0!\0\0\0"


def test_batch_slicing_preserves_decoded_output(monkeypatch):
    monkeypatch.setattr(piece_model, "BYTES_PER_SLICE", 10)
    decoder = piece_model.Decoder(ByteBpeTokenizer.from_tokens(BYTE_TOKENS).model)
    slices = list(piece_model.iter_slices([pa.array([[97, 98], None, [], [99]] * 3)]))
    assert len(slices) > 3
    assert (
        pa.concat_arrays(map(decoder.decode, slices)).to_pylist()
        == [b"ab", None, b"", b"c"] * 3
    )


def test_handles_invalid_input(spark):
    byte_tokenizer = ByteBpeTokenizer.from_tokens(BYTE_TOKENS)
    ids_df = local_table(
        spark,
        list(enumerate([None, [256], [-1], [None], [], [255, 0]])),
        "at int, ids array<int>",
    )
    assert [
        row[1] for row in rows(ids_df.select("at", byte_tokenizer.decode(col("ids"))))
    ] == [None] * 4 + [b"", b"\xff\0"]
    # Deliberately corrupted text: the second byte is invalid UTF-8.
    corrupted = unhex(lit("61FF")).cast("string")
    assert spark.range(1).select(byte_tokenizer.encode(corrupted)).first()[0] == list(
        "a\ufffd".encode()
    )
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpeTokenizer.from_tokens(BYTE_TOKENS[1:])
