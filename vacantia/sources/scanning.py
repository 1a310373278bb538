"""Scan a task's byte range of a large file, grouping it into segments and recording candidate split points.

Whether a separator is a real delimiter depends on all preceding text, which the task doesn't have. Each segment is
therefore scanned twice, assuming it starts outside and inside quotes. No parsing happens here.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Depths are bracket nesting levels relative to the start of the segment.
SCAN_RESULT_TYPE = pa.struct(
    {
        "depth": pa.int64(),  # depth at the end of the segment
        "floor": pa.int64(),  # minimum depth after a closing bracket
        "closings": pa.int64(),  # number of closing brackets that reach `floor`
        "level": pa.int64(),  # minimum depth of a separator
        "cuts": pa.int64(),  # number of separators at `level`
        "first_cut": pa.int32(),
        "last_cut": pa.int32(),
    }
)
SEGMENT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("part", "start", "number", "size", "quotes", "line_feeds"), pa.int64()
        ),
        "ends_line": pa.bool_(),
        "opening": pa.string(),
        "outside": SCAN_RESULT_TYPE,
        "inside": SCAN_RESULT_TYPE,
        "text": pa.binary(),
    }
)
HEAD_BYTES = 64


@dataclass(frozen=True)
class Syntax:
    """Delimiter rules for a file: items are split on unquoted `separator` characters at bracket nesting `depth`.

    At depth 0, brackets and backslashes have no special meaning.
    """

    separator: str
    depth: int


CSV_RECORDS = Syntax("\n", 0)
JSON_ELEMENTS = Syntax(",", 1)


def scan(
    syntax: Syntax, segment_bytes: int, pieces: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate `text` pieces into scanned segments. Pieces arrive in order per file `part` and range `start`.

    Every segment starts with a separator, except the first of a JSON part. A CSV file therefore has an empty item 0,
    and the line feed that the reader drops at the end of a part is restored.
    """
    for (part, start), batches in groupby(
        _batch_pieces(syntax, segment_bytes, pieces), itemgetter(0, 1)
    ):
        for segment_no, text in enumerate(
            _buffer_batches(map(itemgetter(2), batches), segment_bytes)
        ):
            if syntax.depth and start == segment_no == 0:
                text = text[1:]
            segment = {
                "part": part,
                "start": start,
                "number": segment_no,
                **describe(syntax, text),
            }
            yield pa.RecordBatch.from_pylist([segment], SEGMENT_SCHEMA)


def describe(syntax: Syntax, text: bytes) -> dict:
    """Compute a segment's scan statistics. It starts at a comma or line boundary, so never mid-escape in valid JSON."""
    masked_text = (
        text.replace(b"\\\\", b"__").replace(b'\\"', b"__") if syntax.depth else text
    )
    depth_deltas = np.zeros(256, np.int8)
    depth_deltas[list(b"[{")], depth_deltas[list(b"]}")] = syntax.depth, -syntax.depth
    is_structural = depth_deltas != 0
    is_structural[[ord('"'), ord(syntax.separator)]] = True

    data = np.frombuffer(masked_text, np.uint8)
    positions = np.flatnonzero(is_structural[data])
    is_quote = data[positions] == ord('"')
    in_quotes = np.logical_xor.accumulate(is_quote)

    def scan_tokens(unquoted_positions: np.ndarray) -> dict:
        tokens = data[unquoted_positions]
        depths = np.cumsum(depth_deltas[tokens])
        min_close_depth, closings = _find_min_depth(depths, depth_deltas[tokens] < 0)
        min_split_depth, splits = _find_min_depth(
            depths, tokens == ord(syntax.separator)
        )
        split_bounds = (
            dict(zip(("first_cut", "last_cut"), unquoted_positions[splits[[0, -1]]]))
            if len(splits)
            else {}
        )
        stats = {
            "floor": min_close_depth,
            "closings": len(closings),
            "level": min_split_depth,
            "cuts": len(splits),
        }
        return {"depth": depth_deltas[tokens].sum(), **stats, **split_bounds}

    return {
        "size": len(text),
        "quotes": is_quote.sum(),
        "line_feeds": text.count(b"\n"),
        "ends_line": text.endswith(b"\n"),
        "opening": text.lstrip()[:HEAD_BYTES].decode(errors="replace"),
        "outside": scan_tokens(positions[~is_quote & ~in_quotes]),
        "inside": scan_tokens(positions[~is_quote & in_quotes]),
        "text": text,
    }


def _find_min_depth(depths: np.ndarray, mask: np.ndarray) -> tuple[int, np.ndarray]:
    min_depth = depths[mask].min() if mask.any() else 0
    return min_depth, np.flatnonzero(mask & (depths == min_depth))


def _batch_pieces(
    syntax: Syntax, segment_bytes: int, pieces: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, int, pa.Buffer]]:
    """Prefix each piece with its separator and yield batches of up to roughly `segment_bytes` per byte range."""
    for batch in filter(len, pieces):
        parts = batch["part"].to_numpy()
        starts = batch["start"].to_numpy()
        _, offsets, data = pc.binary_replace_slice(
            batch["text"].cast(pa.binary()), 0, 0, syntax.separator
        ).buffers()
        offsets = np.frombuffer(offsets, np.int32, len(batch) + 1)
        boundaries = (
            np.diff(parts) | np.diff(starts) | np.diff(offsets[:-1] // segment_bytes)
        )
        for first, stop in pairwise([0, *np.flatnonzero(boundaries) + 1, len(batch)]):
            yield parts[first], starts[first], data[offsets[first] : offsets[stop]]


def _buffer_batches(batches: Iterable[pa.Buffer], size: int) -> Iterator[bytes]:
    buffer = bytearray()
    for batch in batches:
        buffer += batch
        if len(buffer) >= size:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)
