"""A byte-level BPE vocabulary as a sentencepiece model, and the codec that tasks make of it.

Sentencepiece merges the neighbouring pieces whose union has the highest score, leftmost first. With
each byte written as one character and each piece scored by its negative rank, that is byte-level BPE.
"""

from __future__ import annotations

import struct
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece

from cohortkit.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# Byte b is written as U+0100 + b: no character of that block means anything to sentencepiece.
_BYTE_TO_PIECE = {byte: 0x100 + byte for byte in range(256)}
_PIECE_TO_BYTE = {character: byte for byte, character in _BYTE_TO_PIECE.items()}

# Field numbers and enum values of sentencepiece's model format, a protocol buffer.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALISER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE = 3, 2
_NORMALISER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5

# An encoder remembers the ids of so many pre-tokens, each of at most so many characters.
MAX_REMEMBERED = 200_000
MAX_CACHED_PRETOKEN_CHARS = 64

BYTES_PER_SLICE = 1 << 20


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """The model whose piece ``i`` is ``tokens[i]``, with identity normalisation.

    The unknown piece that the format demands comes last. Nothing is ever encoded as it.
    """
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token))
        + _encode_protobuf_field(_PIECE_SCORE, -float(at))
        for at, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, "<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    turned_off = (
        _encode_protobuf_field(option, 0)
        for option in (
            _ADD_DUMMY_PREFIX,
            _REMOVE_EXTRA_WHITESPACES,
            _ESCAPE_WHITESPACES,
        )
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _MODEL_TYPE_BPE)
        )
        + _encode_protobuf_field(
            _MODEL_NORMALISER,
            _encode_protobuf_field(_NORMALISER_NAME, "identity") + b"".join(turned_off),
        )
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_PIECE)


def _encode_protobuf_field(number: int, value: int | float | str | bytes) -> bytes:
    """One field of a protocol buffer."""
    if isinstance(value, int):
        return _encode_varint(number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(number << 3 | 5) + struct.pack("<f", value)
    payload = value.encode() if isinstance(value, str) else value
    return _encode_varint(number << 3 | 2) + _encode_varint(len(payload)) + payload


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def iter_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The same values in arrays of about :data:`BYTES_PER_SLICE`, which bounds the memory spent on them."""
    for batch in batches:
        n_rows = len(batch) * BYTES_PER_SLICE // (batch.nbytes + 1) + 1
        yield from (
            batch.slice(start, n_rows) for start in range(0, len(batch), n_rows)
        )


def pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    """Each list as little-endian unsigned 32-bit integers."""
    return pa.array(
        (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists), pa.binary()
    )


class Encoder(dict):
    """Encodes batches of texts. As a dictionary, it maps the pre-tokens seen lately to their packed ids."""

    def __init__(self, model: bytes, pattern: str):
        super().__init__()
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._unknown = self._processor.unk_id()
        self._pre_tokens = partial(regex.compile(pattern).findall, concurrent=False)

    def __missing__(self, pre_token: str) -> bytes:
        piece = _token_to_piece(pre_token.encode())
        # A pre-token that is in the vocabulary is one token, even if no chain of merges leads to it.
        whole = self._processor.piece_to_id(piece)
        ids = array(
            "i", self._processor.encode(piece) if whole == self._unknown else [whole]
        ).tobytes()
        if len(pre_token) <= MAX_CACHED_PRETOKEN_CHARS:
            if len(self) >= MAX_REMEMBERED:
                self.clear()
            self[pre_token] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; none may be null."""
        ids, ends = array("i"), [0]
        for text in texts:
            ids.frombytes(
                b"".join(map(self.__getitem__, self._pre_tokens(text.as_py())))
            )
            ends.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), np.frombuffer(ids, np.int32)
        )


class Decoder:
    """Decodes batches of id lists by mapping the model's pieces back to bytes."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(processor.unk_id())))
        self._tokens = pa.array(
            [piece.translate(_PIECE_TO_BYTE).encode("latin-1") for piece in pieces],
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list; null if the list is null or holds anything but ids of the vocabulary."""
        offsets = id_lists.offsets.to_numpy()
        ids = id_lists.values[offsets[0] : offsets[-1]]
        known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(known, ids, None))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets - offsets[0], tokens, mask=id_lists.is_null()
            ),
            b"",
        )
