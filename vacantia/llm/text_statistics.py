"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from vacantia.llm import arrays
from vacantia.llm.words import WordBatch, ngram_hashes, text_spans

STATISTIC_NAMES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

SENTENCE_TERMINATORS = b".!?"
PROSE_PUNCTUATION = b".,;:'\"()-?"
SHORT_WORD_BYTES = 3


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Treat non-ASCII bytes as letters, since they are almost always part of one.
LETTER_MASK = _build_byte_mask(string.ascii_letters.encode() + bytes(range(128, 256)))
UPPERCASE_MASK = _build_byte_mask(string.ascii_uppercase.encode())
DIGIT_MASK = _build_byte_mask(string.digits.encode())
SYMBOL_MASK = ~(
    LETTER_MASK
    | DIGIT_MASK
    | _build_byte_mask(PROSE_PUNCTUATION + string.whitespace.encode())
)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct with a double for each of STATISTIC_NAMES. `text` must not be null; empty text gives zeros."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_statistics(texts[span]) for span in text_spans(texts)]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and evaluate it twice.
    return statistics_udf.asNondeterministic()(text)


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = WordBatch(texts)
    histograms = np.stack(
        [
            np.bincount(text, minlength=256)
            for text in np.split(words.data, words.text_offsets[1:-1])
        ]
    )
    lengths = words.ends - words.starts
    word_bytes = arrays.segment_sum(lengths, words.offsets)
    letters = histograms @ LETTER_MASK
    has_letter = np.logical_or.reduceat(LETTER_MASK[words.data], words.starts)
    ends_sentence = _build_byte_mask(SENTENCE_TERMINATORS)[words.data[words.ends - 1]]
    distinct_words, top_word_counts = _compute_repetition_stats(
        words.owners, words.hashes.view(np.int64), len(texts)
    )
    starts_trigram = words.has_room_for(3)
    distinct_trigrams, _ = _compute_repetition_stats(
        words.owners[starts_trigram],
        ngram_hashes(words.hashes, 3)[starts_trigram],
        len(texts),
    )
    trigrams = np.maximum(words.counts - 2, 0)
    text_bytes = arrays.to_object_array(texts.cast(pa.large_binary()))
    lines, distinct_lines, terminated_lines = np.array(
        [_count_lines(text) for text in text_bytes]
    ).T

    ratios = {
        "words": (words.counts, 1),
        "mean_word_bytes": (word_bytes, words.counts),
        "short_word_share": (
            arrays.segment_sum(lengths <= SHORT_WORD_BYTES, words.offsets),
            words.counts,
        ),
        "letterless_word_share": (
            arrays.segment_sum(~has_letter, words.offsets),
            words.counts,
        ),
        "letter_share": (letters, word_bytes),
        "capital_share": (histograms @ UPPERCASE_MASK, letters),
        "digit_share": (histograms @ DIGIT_MASK, word_bytes),
        "symbol_share": (histograms @ SYMBOL_MASK, word_bytes),
        "sentence_ends_per_word": (
            arrays.segment_sum(ends_sentence, words.offsets),
            words.counts,
        ),
        "distinct_word_share": (distinct_words, words.counts),
        "top_word_share": (top_word_counts, words.counts),
        "repeated_trigram_share": (trigrams - distinct_trigrams, trigrams),
        "words_per_line": (words.counts, lines),
        "repeated_line_share": (lines - distinct_lines, lines),
        "finished_line_share": (terminated_lines, lines),
    }
    columns = [
        ratios[name][0] / np.maximum(ratios[name][1], 1) for name in STATISTIC_NAMES
    ]
    return pa.StructArray.from_arrays(columns, STATISTIC_NAMES)


def _compute_repetition_stats(
    text_idx: np.ndarray, hashes: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(text_idx << 40 | hashes & (2**40 - 1))
    offsets = arrays.get_run_offsets(keys)
    run_text_idx = keys[offsets[:-1]] >> 40
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_idx, np.diff(offsets))
    return np.bincount(run_text_idx, minlength=num_texts), max_counts


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    return (
        len(lines),
        len(set(lines)),
        sum(line[-1] in SENTENCE_TERMINATORS for line in lines),
    )
