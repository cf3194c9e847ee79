"""Byte-level BPE encoding and decoding, using sentencepiece to apply the merges.

No shuffle is required. The model (about 1 MB) is serialized with the tasks, so only the driver
needs the vocabulary file. Every function returns one row per input row, including duplicates,
and preserves the input columns unless an output column has the same name.
"""

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from venuelens.llm.batches import map_slices, text_bytes
from venuelens.llm.corpus import expand_struct
from venuelens.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from venuelens.llm.sentencepiece_model import (
    from_piece,
    read_ranks,
    serialize_model,
    to_piece,
)

# Each task clears its pre-token cache once the estimated size exceeds this limit.
_CACHE_BYTES = 64 << 20
_BYTES_PER_ENTRY = 150


@dataclass(frozen=True)
class Tokenizer:
    """A serialized sentencepiece model and the pattern that splits text into pre-tokens."""

    model: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Build the model from a ``.tiktoken`` file."""
        return cls(serialize_model(read_ranks(path)), pattern)


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` for the full ``text``, without special tokens.

    Null or empty text produces no tokens. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    token_ids = map_slices(text_bytes(), lambda: _Codec(tokenizer).encode, "array<int>")
    return docs_df.withColumn("token_ids", token_ids)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``: null for a null list or a null or unknown id."""
    decoded = map_slices(col("token_ids"), lambda: _Codec(tokenizer).decode, "binary")
    return df.withColumn("decoded", decoded)


def round_trip(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, for verifying that tokenization is lossless."""
    result_type = "struct<token_ids: array<int>, decoded: binary>"
    result_struct = map_slices(
        text_bytes(), lambda: _Codec(tokenizer).round_trip, result_type
    )
    return expand_struct(docs_df, result_struct)


class _Codec:
    """A per-task tokenizer instance that caches the packed token ids of each pre-token."""

    def __init__(self, tokenizer: Tokenizer):
        self._split = make_splitter(tokenizer.pattern)
        self._model = SentencePieceProcessor(model_proto=tokenizer.model)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        tokens = [
            None if piece.startswith("<") else from_piece(piece) for piece in pieces
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._piece_ids = {piece: [token_id] for token_id, piece in enumerate(pieces)}
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        pre_token_lists = [self._split(text) for text in texts.to_pylist()]
        self._learn(set(chain.from_iterable(pre_token_lists)))
        packed_ids = [
            b"".join(map(self._cache.__getitem__, pre_tokens))
            for pre_tokens in pre_token_lists
        ]
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        unk_id = self._model.unk_id()
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        tokens = self._tokens.take(np.where((ids >= 0) & (ids < unk_id), ids, unk_id))
        offsets = np.cumsum([0, *id_lists.value_lengths().fill_null(0).to_pylist()])
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _learn(self, pre_tokens: set[str]) -> None:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        uncached = list(pre_tokens.difference(self._cache))
        pieces = [to_piece(pre_token.encode()) for pre_token in uncached]
        for pre_token, piece, ids in zip(
            uncached, pieces, self._model.encode(pieces, num_threads=1)
        ):
            # An in-vocabulary pre-token maps to a single token, even if no merges produce it.
            packed_ids = np.array(self._piece_ids.get(piece, ids), np.int32).tobytes()
            self._cache[pre_token] = packed_ids
            self._cached_bytes += _BYTES_PER_ENTRY + len(piece) + len(packed_ids)
