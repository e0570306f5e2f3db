"""Labeling functions (lexicons and regexes) for toxicity detection, and the text features they use."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixeltwin.llm.arrays import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    owners,
    concat_ranges,
)
from pixeltwin.llm.texts import Words

# Common English abusive terms, by category. Lexicons for other languages are induced from labelled examples.
LEXICONS = {
    "insult": "idiot idiots moron morons imbecile cretin dimwit halfwit loser losers clown fool jerk scum scumbag",
    "contempt": "stupid dumb brainless pathetic worthless disgusting repulsive vile trash filth vermin subhuman",
    "profanity": "fuck fucking fucker motherfucker shit bullshit bitch bastard asshole cunt dickhead whore slut",
}
N_INDUCED_LEXICONS = 4

_ABUSE_PATTERN = "|".join(" ".join(LEXICONS.values()).split())

# RE2 patterns.
PATTERNS = {
    "addressed_insult": rf"(?i)\b(you|you're|u)( \w+){{0,3}} ({_ABUSE_PATTERN})\b",
    "threat": r"(?i)\b(kill|murder|strangle|stab|shoot|hurt) (you|yourself|your family)\b",
    "dismissal": r"(?i)\b(shut up|drop dead|go to hell|go die|nobody likes you|i hate you)\b",
    "masked_abuse": r"(?i)\b(f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[1!]d[i1!][o0]t|st[u*]p[1!*]d)",
    "shouting": r"[A-Z]{4,} [A-Z]{2,}!",
}

# Thresholds on abusive terms per word: below SPARSE matches may be incidental; at DENSE or above the tone is abusive.
SPARSE, DENSE = 0.004, 0.01

# A term is either a whole word or a stem: a word prefix of one of these lengths, followed by a hyphen.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# The label emitted by each labeling function, in the column order of ``votes``.
VOTERS = {
    **dict.fromkeys(
        [*LEXICONS, *(f"induced_{n}" for n in range(N_INDUCED_LEXICONS)), *PATTERNS], 1
    ),
    **{
        "repeated_abuse": 1,
        "dense_abuse": 1,
        "sparse_abuse": 0,
        "lone_term": 0,
        "no_abuse": 0,
    },
}

PROFILE_SCHEMA = "n_words long, patterns long, terms array<long>, counts array<long>"


def _split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphabetic words. The regex runs only on distinct tokens."""
    tokens = Words.split(texts)
    subwords = Words.split(
        pc.replace_substring_regex(
            pc.utf8_lower(tokens.vocabulary), r"[^\p{L}\p{M}]+", " "
        )
    )
    lengths = subwords.lengths[tokens.ids]
    ids = subwords.ids[concat_ranges(subwords.offsets[tokens.ids], lengths)]
    return Words(subwords.vocabulary, ids, lengths_to_offsets(lengths)[tokens.offsets])


def _words_and_stems(words: pa.Array) -> list[pa.Array]:
    """Return the words, followed by one array of stems per stem length. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), None)
        for n in STEM_LENGTHS
    )
    return [words, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]


class Profiles(NamedTuple):
    """Features for a batch of texts: word counts, regex match bitmasks and a sparse (COO) document-term matrix."""

    n_words: np.ndarray
    patterns: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, vocabulary: pa.Array) -> "Profiles":
        patterns = np.zeros(len(texts), np.int64)
        for bit, pattern in enumerate(PATTERNS.values()):
            patterns[
                pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            ] |= (1 << bit)
        words, flat_indices = _split_words(texts), []
        rows = words.rows
        for word_forms in _words_and_stems(words.vocabulary):
            term_ids = (
                pc.index_in(word_forms, vocabulary).fill_null(-1).to_numpy()[words.ids]
            )
            flat_indices.append(
                rows[term_ids >= 0] * len(vocabulary) + term_ids[term_ids >= 0]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return cls(
            words.lengths, patterns, *np.divmod(flat_indices, len(vocabulary)), counts
        )

    @classmethod
    def of_table(cls, table: pa.Table) -> "Profiles":
        (terms, offsets), (counts, _) = (
            flatten_lists(table[name].combine_chunks()) for name in ("terms", "counts")
        )
        columns = table["n_words"].to_numpy(), table["patterns"].to_numpy()
        return cls(*columns, owners(offsets), terms.to_numpy(), counts.to_numpy())

    def columns(self) -> dict[str, np.ndarray | pa.Array]:
        offsets = lengths_to_offsets(
            np.bincount(self.rows, minlength=len(self.n_words))
        )
        list_columns = {
            "terms": to_list_array(self.terms, offsets),
            "counts": to_list_array(self.counts, offsets),
        }
        return {"n_words": self.n_words, "patterns": self.patterns, **list_columns}

    @property
    def densities(self) -> np.ndarray:
        """Term counts normalized by text length and scaled so that ``DENSE`` maps to 1."""
        return self.counts / self.n_words[self.rows] / DENSE

    def hits(self, term_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.counts * term_mask[self.terms], len(self.n_words)
        )


def term_presence(texts: pa.Array, weights: np.ndarray) -> pa.RecordBatch:
    """Return the weighted sum of each term's per-text presence scores, which range from 0 to 1.

    ``n_toxic`` is the number of positively weighted texts that contain the term.
    """
    words = _split_words(texts)
    terms = []
    presence_sums = []
    n_toxic = []
    flat_indices, counts = np.unique(
        words.ids.astype(np.int64) * len(texts) + words.rows, return_counts=True
    )
    word_ids, rows = np.divmod(flat_indices, len(texts))
    word_presence = np.bincount(
        word_ids, weights[rows] * -np.expm1(-counts / words.lengths[rows] / DENSE)
    )
    is_toxic = weights[rows] > 0
    for word_forms in _words_and_stems(words.vocabulary):
        encoded = word_forms.dictionary_encode("encode")
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        term_text_pairs = np.unique(
            term_ids[word_ids[is_toxic]] * len(texts) + rows[is_toxic]
        )
        terms.append(encoded.dictionary)
        presence_sums.append(np.bincount(term_ids, word_presence).astype(np.float64))
        n_toxic.append(
            np.bincount(
                term_text_pairs // len(texts), minlength=len(encoded.dictionary)
            )
        )
    data = {
        "term": pa.concat_arrays(terms),
        "presence": np.concatenate(presence_sums),
        "n_toxic": np.concatenate(n_toxic),
    }
    return pa.record_batch(data).drop_null()


def induce_lexicons(
    vocabulary: list[str],
    examples: Profiles,
    weights: np.ndarray,
    min_gain: float = 0.75,
) -> np.ndarray:
    """Return each term's lexicon index, or -1 if it has none. Toxic examples have positive weights, others negative.

    Terms are selected greedily: each step adds the term that best covers the remaining toxic examples. This excludes
    the benign words of a heavily duplicated toxic text, as well as words and stems that overlap a selected term.
    """
    seed_terms = {
        word: lexicon_id
        for lexicon_id, words in enumerate(LEXICONS.values())
        for word in words.split()
    }
    lexicon_ids = np.array([seed_terms.get(term, -1) for term in vocabulary])
    terms = np.array(vocabulary)
    densities = examples.densities
    bases = np.strings.rstrip(terms, "-")
    is_stem = np.strings.endswith(terms, "-")
    residuals = weights.astype(np.float64)
    eligible = np.ones(len(vocabulary), bool)
    n_induced = 0
    new_term_ids = np.flatnonzero(lexicon_ids >= 0)
    while True:
        for term_id in new_term_ids:
            term_mask = examples.terms == term_id
            toxic_mask = term_mask & (weights[examples.rows] > 0)
            residuals[examples.rows[toxic_mask]] *= np.exp(-densities[toxic_mask])
            eligible &= ~(is_stem & np.strings.startswith(bases[term_id], bases))
            eligible &= ~(
                np.strings.startswith(bases, bases[term_id])
                if is_stem[term_id]
                else bases == bases[term_id]
            )
        gains = (
            np.bincount(
                examples.terms,
                residuals[examples.rows] * -np.expm1(-densities),
                len(vocabulary),
            )
            * eligible
        )
        if gains.max() < min_gain:
            return lexicon_ids
        new_term_ids = [gains.argmax()]
        lexicon_ids[new_term_ids], n_induced = (
            len(LEXICONS) + n_induced % N_INDUCED_LEXICONS,
            n_induced + 1,
        )


def votes(profiles: Profiles, lexicon_ids: np.ndarray) -> np.ndarray:
    """Return a boolean matrix indicating which of the ``VOTERS`` (columns) fire for each text (rows)."""
    hits = profiles.hits(lexicon_ids >= 0)
    n_words = np.maximum(profiles.n_words, 1)
    hits_by_lexicon = [
        profiles.hits(lexicon_ids == index)
        for index in range(len(LEXICONS) + N_INDUCED_LEXICONS)
    ]
    meets_threshold = hits >= SPARSE * n_words
    return np.column_stack(
        [
            *(
                (lexicon_hits > 0) & (meets_threshold | (lexicon_hits > 2))
                for lexicon_hits in hits_by_lexicon
            ),
            *(profiles.patterns >> bit & 1 == 1 for bit in range(len(PATTERNS))),
            meets_threshold & (hits > 1),
            hits >= DENSE * n_words,
            ~meets_threshold & (hits > 0),
            hits == 1,
            hits == 0,
        ]
    )
