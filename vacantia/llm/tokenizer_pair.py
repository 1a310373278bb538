"""Encode the same texts with a byte-level BPE and a SentencePiece BPE, tracking the byte offset of each token."""

import json
import os
from collections.abc import Callable
from functools import cached_property, lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vacantia.llm import arrays
from vacantia.llm.words import TokenCache

SPACE_MARKER = "▁"
# A byte-level vocabulary maps these bytes to themselves and all others, in order, to code points starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
CHUNKS_PER_LINE = 100
# Prepended to uncached chunks before encoding, to absorb the leading space that SentencePiece adds to a text.
DUMMY_PREFIX = "a"


class TokenBatch(NamedTuple):
    """One tokenizer's output for a batch. `starts` are byte offsets into the concatenated texts that have tokens."""

    ids: np.ndarray
    documents: np.ndarray
    starts: np.ndarray


def chunk_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds in UTF-8 data that follow a definitely non-whitespace character.

    Both tokenizers always split at these positions. U+2581 and all non-ASCII whitespace start with the byte C2, E1,
    E2 or E3.
    """
    is_start = (data == 0x20) | (data == 0x0A)
    is_start[1:] &= data[:-1] > 0x20
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= data[:-3] - np.uint8(0xE1) > 2
    return is_start


class ChunkCache(TokenCache):
    """A token cache with lower limits, since it shares worker memory with two tokenizers and the alignment step."""

    REMEMBERED_BYTES = 12 * 2**20
    ENCODED_AT_ONCE = 5_000


class TokenizerPair:
    """Wraps tokenizer A, a byte-level BPE given as JSON, and tokenizer B, a serialized SentencePiece BPE model.

    Texts are split into roughly word-sized chunks, and only cache misses are passed to the two libraries.
    Internally, B's IDs are offset by A's vocabulary size so that both share one cache and one ID-to-bytes table.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        config = json.loads(byte_level)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(
                "Side A must be a byte-level BPE with the usual split pattern and no normaliser"
            )
        self._byte_level = byte_level
        self._pieces = pieces

    def encode(self, texts: pa.Array) -> tuple[TokenBatch, TokenBatch]:
        """Encode each text, prefixed with a space, with both tokenizers.

        Empty texts and texts that either tokenizer cannot round-trip produce no tokens.
        """
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = arrays.to_ragged_bytes(prefixed)
        is_boundary = np.append(chunk_start_mask(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = self._memo.token_ids(
            chunks, np.searchsorted(chunk_offsets, text_offsets)
        )

        byte_lengths = self._widths[ids]
        doc_indices = arrays.get_segment_ids(offsets)
        is_lossless = np.repeat(
            arrays.segment_sum(byte_lengths, offsets) == 2 * np.diff(text_offsets),
            np.diff(offsets),
        )

        def select_tokens(selection: np.ndarray, id_offset: int) -> TokenBatch:
            selection = np.flatnonzero(selection & is_lossless)
            return TokenBatch(
                ids[selection] - id_offset,
                doc_indices[selection],
                arrays.lengths_to_offsets(byte_lengths[selection])[:-1],
            )

        vocab_size_a = self.sizes[0]
        return select_tokens(ids < vocab_size_a, 0), select_tokens(
            ids >= vocab_size_a, vocab_size_a
        )

    @cached_property
    def sizes(self) -> tuple[int, int]:
        return self._side_a.get_vocab_size(), len(self._side_b)

    @cached_property
    def _side_a(self) -> Tokenizer:
        # Disable tokenizer parallelism, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._byte_level)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _side_b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._pieces)

    @cached_property
    def _token_bytes(self) -> pa.Array:
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=0x100))

        def decode_a(token_id: int) -> bytes:
            return (
                self._side_a.id_to_token(token_id)
                .translate(byte_decoder)
                .encode("latin-1", "replace")
            )

        def decode_b(token_id: int) -> bytes:
            piece = self._side_b.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._side_b.is_byte(token_id)
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        table = pa.array(
            [
                *map(decode_a, range(self.sizes[0])),
                *map(decode_b, range(self.sizes[1])),
            ],
            pa.binary(),
        )
        data, offsets = arrays.to_ragged_bytes(table[self.sizes[0] :])
        if (chunk_start_mask(data) & (arrays.get_segment_positions(offsets) > 0)).any():
            raise ValueError("Side B must have no piece that spans several words")
        return table

    @cached_property
    def _widths(self) -> np.ndarray:
        return pc.binary_length(self._token_bytes).to_numpy()

    @cached_property
    def _memo(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)

    def _encode_a(self, lines: list[str]) -> list[list[int]]:
        encodings = self._side_a.encode_batch_fast(
            [f" {line}" for line in lines], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_b(self, lines: list[str]) -> list[list[int]]:
        return self._side_b.encode(lines, num_threads=1)

    def _encode_chunks(self, chunks: list[str]) -> pa.Array:
        """Return each chunk's token IDs from A, then from B. A tokenizer that cannot round-trip the chunk adds none."""
        data, offsets = arrays.to_ragged_bytes(pa.array(chunks, pa.string()))
        is_line_start = ~chunk_start_mask(data)[offsets[:-1]]
        is_line_start[::CHUNKS_PER_LINE] = True
        ids_a = self._encode_in_lines(self._encode_a, 0, data, offsets, is_line_start)
        ids_b = self._encode_in_lines(
            self._encode_b, self.sizes[0], data, offsets, is_line_start
        )
        return pc.binary_join_element_wise(ids_a, ids_b, b"")

    def _encode_in_lines(
        self,
        encode_fn: Callable,
        id_offset: int,
        data: np.ndarray,
        offsets: np.ndarray,
        is_line_start: np.ndarray,
    ) -> pa.Array:
        """Encode chunks concatenated into lines, then map the token IDs back to chunks by byte offset.

        Lines that fail to round-trip are retried as individual chunks.
        """
        line_offsets = np.append(np.flatnonzero(is_line_start), len(is_line_start))
        lines = arrays.to_binary_array(data, offsets[line_offsets])
        prefix_ids, *encoded = encode_fn(
            [
                DUMMY_PREFIX + line
                for line in ["", *arrays.to_object_array(lines.view(pa.string()))]
            ]
        )
        encoded = [ids[len(prefix_ids) :] for ids in encoded]
        ids, counts = np.fromiter(
            chain.from_iterable(encoded), np.int32
        ) + id_offset, list(map(len, encoded))

        decoded, token_offsets = arrays.to_ragged_bytes(self._token_bytes.take(ids))
        is_lossless_line = arrays.to_object_array(
            pc.equal(
                arrays.to_binary_array(
                    decoded, token_offsets[arrays.lengths_to_offsets(counts)]
                ),
                lines,
            )
        )
        is_lossless_chunk = np.repeat(is_lossless_line, np.diff(line_offsets))
        if not (is_lossless_chunk | is_line_start).all():
            return self._encode_in_lines(
                encode_fn, id_offset, data, offsets, is_line_start | ~is_lossless_chunk
            )
        ids = ids[np.repeat(is_lossless_line, counts)]
        chunk_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._widths[ids]),
            arrays.lengths_to_offsets(np.diff(offsets) * is_lossless_chunk),
        )
        return arrays.to_binary_array(ids.view(np.uint8), chunk_offsets * ids.itemsize)


@lru_cache(maxsize=1)
def loaded_pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """Return a cached tokenizer pair. Python workers are reused across jobs, so this avoids reloading it per job."""
    return TokenizerPair(byte_level, pieces)
