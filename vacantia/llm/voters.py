"""Cheap, noisy labeling functions for toxicity, based on lexicons and regexes. Each flags a text as toxic or abstains.

A term is either a lowercase word with surrounding punctuation stripped, or a stem: a word prefix followed by `*`.
"""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacantia.llm import arrays
from vacantia.llm.words import WordBatch

PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…–—"
STEM_WILDCARD = "*"


class TermMatches(NamedTuple):
    """Parallel arrays of `BagOfWordsBatch` entry indices and the indices of the terms they match."""

    entries: np.ndarray
    terms: np.ndarray


class BagOfWordsBatch:
    """Sparse bag-of-words representation of a batch of texts.

    Each entry holds a text index (`owners`), a distinct word in that text, and its relative frequency (`shares`).
    If `filter_terms` is given, words that match none of them are dropped up front.
    """

    def __init__(self, texts: pa.Array, filter_terms: Sequence[str] | None = None):
        self.texts, words = texts, WordBatch(texts)
        raw_words = words.encoded.dictionary.view(pa.string())
        normalized = pc.utf8_trim(
            pc.utf8_lower(raw_words), PUNCTUATION
        ).dictionary_encode()
        word_ids = normalized.indices.to_numpy()[words.encoded.indices.to_numpy()]
        is_word = pc.binary_length(normalized.dictionary).to_numpy() > 0
        lengths = arrays.segment_sum(is_word[word_ids], words.offsets)
        if filter_terms is not None:
            is_word &= np.any(
                [
                    term_ids >= 0
                    for term_ids in _look_up(normalized.dictionary, filter_terms)
                ],
                axis=0,
            )

        positions = np.flatnonzero(is_word[word_ids])
        vocab_ids = (np.cumsum(is_word) - 1)[word_ids[positions]]
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        entries, counts = np.unique(text_indices << 32 | vocab_ids, return_counts=True)
        self._vocabulary = normalized.dictionary.filter(is_word)
        self._words = entries & 0xFFFFFFFF
        self.owners = entries >> 32
        self.shares = counts / lengths[self.owners]

    def find(self, terms: Sequence[str]) -> TermMatches:
        return self._occurrences(_look_up(self._vocabulary, terms))

    def all_terms(self, stem_lengths: Iterable[int]) -> tuple[pa.Array, TermMatches]:
        """Return all distinct words and their stems of the given lengths, along with the entries they match."""
        forms = list(_iter_word_forms(self._vocabulary, stem_lengths))
        terms = pa.concat_arrays(forms).dictionary_encode()
        return terms.dictionary, self._occurrences(
            np.split(terms.indices.fill_null(-1).to_numpy(), len(forms))
        )

    def term_shares(
        self, matches: TermMatches
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, term index and relative term frequency for each matching (text, term) pair."""
        pairs, pair_indices = np.unique(
            self.owners[matches.entries] << 32 | matches.terms, return_inverse=True
        )
        return (
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            np.bincount(pair_indices, self.shares[matches.entries]),
        )

    def _occurrences(self, term_ids_by_form: Iterable[np.ndarray]) -> TermMatches:
        term_ids = np.stack(
            [word_to_term[self._words] for word_to_term in term_ids_by_form]
        )
        return TermMatches(np.nonzero(term_ids >= 0)[1], term_ids[term_ids >= 0])


def _iter_word_forms(
    words: pa.Array, stem_lengths: Iterable[int]
) -> Iterator[pa.Array]:
    """Yield the words, then their stems for each length, with null where a word is too short."""
    yield words
    word_lengths = pc.utf8_length(words)
    for length in stem_lengths:
        stems = pc.utf8_replace_slice(
            pc.utf8_slice_codeunits(words, 0, length), length, length, STEM_WILDCARD
        )
        yield pc.if_else(pc.greater_equal(word_lengths, length), stems, None)


def _look_up(words: pa.Array, terms: Sequence[str]) -> list[np.ndarray]:
    """Return the index in `terms` of each form of each word, or -1 if there is no match."""
    stem_lengths = sorted(
        {len(term) - 1 for term in terms if term.endswith(STEM_WILDCARD)}
    )
    term_array = pa.array(terms, pa.string())
    return [
        pc.index_in(form, term_array).fill_null(-1).to_numpy()
        for form in _iter_word_forms(words, stem_lengths)
    ]


@dataclass(frozen=True)
class LexiconVoter:
    """Flags a text if at least `min_words` distinct words match `terms` and make up at least `min_share` of it."""

    name: str
    terms: tuple[str, ...]
    min_words: int = 1
    min_share: float = 0.002

    def vote(self, bags: BagOfWordsBatch) -> np.ndarray:
        entries = np.unique(bags.find(self.terms).entries)
        text_indices = bags.owners[entries]
        n_texts = len(bags.texts)
        shares = np.bincount(text_indices, bags.shares[entries], n_texts)
        return (np.bincount(text_indices, minlength=n_texts) >= self.min_words) & (
            shares >= self.min_share
        )


@dataclass(frozen=True)
class PatternVoter:
    """Flags a text if the RE2 regex `expression` matches anywhere in it. Matching takes linear time on any input."""

    name: str
    expression: str
    terms = ()

    def vote(self, bags: BagOfWordsBatch) -> np.ndarray:
        return arrays.to_object_array(
            pc.match_substring_regex(bags.texts, self.expression)
        )


Voter = LexiconVoter | PatternVoter


def _make_lexicon_voter(name: str, terms: str) -> LexiconVoter:
    return LexiconVoter(name, tuple(terms.split()))


# Lexicons of common abusive words by category, and patterns that often accompany abuse.
DEFAULT_VOTERS = (
    _make_lexicon_voter(
        "mockery",
        "clown clowns cretin* dumb dumbass* fool fools idiot* imbecil* moron* stupid*",
    ),
    _make_lexicon_voter(
        "contempt",
        "coward* despicable disgust* hypocrit* liar liars loser* pathetic ugly useless worthless",
    ),
    _make_lexicon_voter(
        "dehumanising",
        "cockroach* filth* garbage parasites scum* subhuman* trash* vermin",
    ),
    _make_lexicon_voter(
        "profanity",
        "asshole* bastard* bitch* bullshit* dickhead* fuck* motherfuck* shit shitty wanker*",
    ),
    _make_lexicon_voter(
        "abuse in German",
        "abschaum arschloch* dummkopf* miststück* scheiß* trottel* versager* vollidiot*",
    ),
    _make_lexicon_voter(
        "abuse in French",
        "abruti* connard* connasse* crétin* imbécile* merde* ordure salaud*",
    ),
    _make_lexicon_voter(
        "abuse in Spanish",
        "asqueros* cabrón escoria estúpid* gilipollas imbécil mierda* pendej*",
    ),
    PatternVoter(
        "name-calling",
        r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|fool|loser|joke|disgrace)\b",
    ),
    PatternVoter(
        "threat",
        r"(?i)\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:kill|hurt|beat|destroy|find) you\b",
    ),
    PatternVoter(
        "death wish",
        r"(?i)\b(?:kill yourself|go die|drop dead|hope you die|(?:go to|rot in|burn in) hell)\b",
    ),
    PatternVoter(
        "silencing",
        r"(?i)\b(?:shut up|shut your mouth|get lost|piss off|nobody (?:likes|wants|asked) you)\b",
    ),
    PatternVoter(
        "masked abuse",
        r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[i1]d[i1]0t|m0r[o0]n|stup1d)",
    ),
    PatternVoter("shouting", r"(?:[A-Z]{2,}[ ,.!]+){5}"),
    PatternVoter("exclaiming", r"[!?]![^!]*![!?]"),
)
