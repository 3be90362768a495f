"""Byte-level BPE encoding and decoding as column functions. Neither requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cohortkit.llm.documents import null_to_empty
from cohortkit.llm.piece_model import (
    Decoder,
    Encoder,
    iter_slices,
    pack_token_ids,
    serialise_model,
)
from cohortkit.sources.folder import Folder

# Standard byte-level BPE pre-tokenisation: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class ByteBpeTokenizer:
    """A tokeniser without special tokens. ``model`` is serialised with the tasks, so executors need no model file.

    Each column function reads one column and returns one value per row, regardless of other columns or duplicates.
    """

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_tokens(
        cls, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN
    ) -> ByteBpeTokenizer:
        """Build a tokeniser from tokens in rank order, which must include all 256 single-byte tokens."""
        if len({token for token in tokens if len(token) == 1}) < 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        return cls(serialise_model(tokens), pattern)

    @classmethod
    def from_rank_file(
        cls,
        spark: SparkSession,
        folder: str,
        file_name: str,
        pattern: str = SPLIT_PATTERN,
    ) -> ByteBpeTokenizer:
        """Load a file with one base64 token and its rank per line, from any file system Spark supports."""
        entries = (
            line.split()
            for line in Folder(spark, folder).read_text(file_name).splitlines()
            if line
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if sorted(tokens_by_rank) != list(range(len(tokens_by_rank))):
            raise ValueError(
                f"the ranks in {file_name} must count up from 0 without gaps"
            )
        return cls.from_tokens(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
        )

    def encode(self, text: Column, *, packed: bool = False) -> Column:
        """Encode text as token IDs without truncation. Null or empty text yields no IDs.

        The result is an ``array<int>`` or, if ``packed``, the little-endian uint32 binary format that
        training data loaders read. Invalid UTF-8 bytes are encoded as the replacement character.
        """
        model, pattern = self.model, self.pattern

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for token_ids in map(Encoder(model, pattern).encode, iter_slices(batches)):
                yield pack_token_ids(token_ids) if packed else token_ids

        return _apply_udf_once(encode, _get_token_ids_type(packed), text)

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to bytes. Return null if the array is null or contains a null or unknown ID."""
        model = self.model

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Decoder(model).decode, iter_slices(batches))

        return decode(token_ids)

    def round_trip(self, text: Column, *, packed: bool = False) -> Column:
        """Return a struct of the token ``ids``, as produced by :meth:`encode`, and their ``decoded`` bytes.

        This uses one UDF because chaining ``encode`` and ``decode`` would need a second Python worker per task.
        """
        model, pattern = self.model, self.pattern

        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(model)
            for token_ids in map(Encoder(model, pattern).encode, iter_slices(batches)):
                results = (
                    pack_token_ids(token_ids) if packed else token_ids
                ), decoder.decode(token_ids)
                yield pa.StructArray.from_arrays(results, ["ids", "decoded"])

        return _apply_udf_once(
            round_trip, f"ids {_get_token_ids_type(packed)}, decoded binary", text
        )


def _get_token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _apply_udf_once(
    function: Callable[..., Iterator[pa.Array]], return_type: str, text: Column
) -> Column:
    # Mark the UDF as nondeterministic so the optimiser does not re-evaluate it for every use of the result.
    return arrow_udf(function, return_type).asNondeterministic()(
        make_valid_utf8(null_to_empty(text))
    )
