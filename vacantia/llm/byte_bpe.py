"""Byte-level BPE tokenization using a SentencePiece model built directly from a merge rank table.

SentencePiece merges the adjacent pair with the highest score, while byte-level BPE merges the pair with the lowest
rank. The two are equivalent when each byte maps to one character, each piece is scored by its negated rank and
normalization is disabled. No training or shuffle is required.
"""

import base64
from collections.abc import Iterator
from functools import cache, cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from vacantia.llm import arrays
from vacantia.llm.cluster import ship_package
from vacantia.llm.documents import select_texts
from vacantia.llm.words import TokenCache, slice_batches
from vacantia.sources import filesystem

# Pre-tokenization pattern of the common 50k vocabularies: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to code points starting at U+0100, none of which has a special meaning in SentencePiece.
BYTE_TO_CODEPOINT = {byte: 0x100 + byte for byte in range(256)}
CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in BYTE_TO_CODEPOINT.items()}

# This code point is unassigned in every Unicode version.
UNASSIGNED_CHAR = "\U0010ffff"


def encode_documents(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each input row, matching tiktoken's `encode_ordinary`.

    If `decode` is set, also decode the ids into a binary `decoded` column in the same pass. Null or empty text yields
    no ids. As in tiktoken, letters and digits newer than tiktoken's Unicode version are split like other symbols.
    """
    codec = _broadcast_codec(docs.sparkSession, ranks_path, pattern)

    def encode_batches(batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids = codec.value.encode(batch["text"])
            decoded = {"decoded": codec.value.decode(ids)} if decode else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (", decoded binary" if decode else "")
    return select_texts(docs).drop("row").mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Return `doc_id` and the bytes `decoded` from `ids`. Null ids are skipped; out-of-vocabulary ids raise."""
    codec = _broadcast_codec(encoded.sparkSession, ranks_path, SPLIT_PATTERN)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return encoded.select("doc_id", decode(ids).alias("decoded"))


def serialize_model(rank_file: bytes) -> bytes:
    """Build a serialized SentencePiece model from `base64-token rank` lines, using the ranks as piece ids."""
    vocab = sorted(
        (int(rank), base64.b64decode(token))
        for token, rank in map(bytes.split, rank_file.splitlines())
    )
    if [rank for rank, _ in vocab] != list(range(len(vocab))) or sum(
        len(token) == 1 for _, token in vocab
    ) != 256:
        raise ValueError(
            "The ranks must count up from 0, and each of the 256 bytes must have one"
        )
    model = ModelProto(
        trainer_spec={
            "model_type": TrainerSpec.BPE,
            "unk_id": len(vocab),
            "bos_id": -1,
            "eos_id": -1,
        },
        normalizer_spec={
            "name": "identity",
            "add_dummy_prefix": False,
            "remove_extra_whitespaces": False,
            "escape_whitespaces": False,
        },
    )
    for rank, token in vocab:
        model.pieces.add(piece=_bytes_to_unicode(token), score=-rank)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


def _bytes_to_unicode(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_TO_CODEPOINT)


@cache
def newer_characters() -> frozenset[str]:
    """Return the letters and digits that `regex` recognizes but tiktoken does not, by testing all of Unicode."""
    letter_or_digit = r"[\p{L}\p{N}]"
    all_chars = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "classes",
        pat_str=letter_or_digit,
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    tiktoken_chars = bytes(matcher.encode_ordinary(all_chars)).decode()
    return frozenset(regex.findall(letter_or_digit, all_chars)).difference(
        tiktoken_chars
    )


def _broadcast_codec(spark: SparkSession, ranks_path: str, pattern: str) -> Broadcast:
    ship_package(spark)
    return spark.sparkContext.broadcast(
        ByteCodec(serialize_model(filesystem.read_bytes(spark, ranks_path)), pattern)
    )


class ByteCodec:
    """Batch encoder and decoder. The model is loaded lazily, once per worker."""

    def __init__(self, model: bytes, pattern: str):
        self._model = model
        self._pattern = regex.compile(pattern)
        self._newer = newer_characters()

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        return {
            self._processor.id_to_piece(piece_id): piece_id
            for piece_id in range(self._processor.unk_id())
        }

    @cached_property
    def _piece_bytes(self) -> pa.Array:
        return pa.array(
            [
                piece.translate(CODEPOINT_TO_BYTE).encode("latin-1")
                for piece in self._piece_ids
            ],
            pa.binary(),
        )

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache(self._encode_pre_tokens)

    def _encode_pre_tokens(self, pre_tokens: list[str]) -> pa.Array:
        """Encode pre-tokens, preferring an exact vocabulary match even if no sequence of merges produces it."""
        mapped = [_bytes_to_unicode(pre_token.encode()) for pre_token in pre_tokens]
        bpe_ids = self._processor.encode(mapped, num_threads=1)
        id_lists = [
            ids if exact_id is None else [exact_id]
            for ids, exact_id in zip(bpe_ids, map(self._piece_ids.get, mapped))
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return arrays.to_binary_array(
            ids.view(np.uint8), 4 * arrays.lengths_to_offsets(list(map(len, id_lists)))
        )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._newer.isdisjoint(text):
            return self._pattern.findall(text)
        masked = "".join(
            UNASSIGNED_CHAR if char in self._newer else char for char in text
        )
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def encode(self, texts: pa.Array) -> pa.Array:
        splits = [self._split(text) for text in arrays.to_object_array(texts)]
        pre_tokens = pa.array(
            list(chain.from_iterable(splits)), pa.string()
        ).dictionary_encode()
        return arrays.to_list_array(
            *self._memo.token_ids(
                pre_tokens, arrays.lengths_to_offsets(list(map(len, splits)))
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        data, offsets = arrays.to_ragged_bytes(self._piece_bytes.take(ids.flatten()))
        return arrays.to_binary_array(
            data, offsets[arrays.lengths_to_offsets(np.asarray(ids.value_lengths()))]
        )
