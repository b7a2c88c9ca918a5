"""Document-level word, line and repetition metrics.

Words are delimited by ASCII whitespace (space, and tab through carriage return). Lines are
delimited by line feeds and are counted only if they contain a word.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from claimtide.functions import ColumnOrName
from claimtide.llm.batches import map_texts, lengths_to_offsets, get_string_buffers

MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines equal to an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs more than once",
    "n_lines": "lines",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_doubled_words": "words equal to the word before",
    "n_letter_words": "words with a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_digits": "characters from 0 to 9",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


class Tokens:
    """Dictionary-encoded words or lines from a batch of texts, in their original order.

    Attributes:
        vocabulary: The distinct tokens.
        codes: The vocabulary index of each token.
        owners: The index of the text that each token belongs to.
    """

    def __init__(self, tokens_per_text: pa.ListArray):
        tokens = tokens_per_text.flatten()
        is_non_blank = pc.and_not(pc.not_equal(tokens, ""), pc.ascii_is_space(tokens))
        encoded = tokens.filter(is_non_blank).dictionary_encode()
        self.n_texts = len(tokens_per_text)
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = (
            tokens_per_text.value_parent_indices().filter(is_non_blank).to_numpy()
        )

    @classmethod
    def words(cls, texts: pa.Array) -> "Tokens":
        """Split non-null texts into words."""
        return cls(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Tokens":
        """Split non-null texts into lines."""
        return cls(pc.split_pattern(texts, "\n"))

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.bincount(self.owners, minlength=self.n_texts)

    @cached_property
    def terms(self) -> np.ndarray:
        """The term id of each token, shared only by identical tokens within the same text."""
        return self.followed_by(self.owners, self.codes)

    def followed_by(self, prefixes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Assign a zero-based id to each distinct (prefix, token) pair, in order of first appearance."""
        return (
            pa.array(prefixes.astype(np.int64) * len(self.vocabulary) + codes)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def total(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token integer values for each text."""
        return np.diff(
            lengths_to_offsets(token_values)[lengths_to_offsets(self.counts)]
        )

    def total_by_entry(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Look up each token's integer value by vocabulary index and sum the values for each text."""
        return self.total(np.asarray(vocab_values)[self.codes])

    def distinct_counts(self) -> np.ndarray:
        """Count the distinct tokens in each text."""
        return self.total(np.diff(np.maximum.accumulate(self.terms), prepend=-1))


def compute_measures(text_col: ColumnOrName) -> Column:
    """Return a struct column of all ``MEASURES``. Every field is zero for null or empty text."""

    def measure_batch(texts: pa.Array) -> pa.Array:
        metrics = measure_texts(Tokens.words(texts), Tokens.lines(texts))
        return pa.StructArray.from_arrays(
            [metrics[name] for name in MEASURES], list(MEASURES)
        )

    return map_texts(
        text_col, measure_batch, ", ".join(f"{name} bigint" for name in MEASURES)
    )


def measure_texts(words: Tokens, lines: Tokens) -> dict[str, np.ndarray]:
    """Compute all ``MEASURES`` for a batch of texts from their ``words`` and ``lines``."""
    top_word_counts = np.zeros(words.n_texts, np.int64)
    np.maximum.at(top_word_counts, words.owners, np.bincount(words.terms)[words.terms])
    return {
        "n_words": words.counts,
        "word_chars": words.total_by_entry(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total_by_entry(_count_ascii(words.vocabulary, b"#*$%&|<>")),
        "n_dup_lines": lines.counts - lines.distinct_counts(),
        "n_repeat_words": words.total(_in_repeated_window(words)),
        "n_lines": lines.counts,
        "n_distinct_words": words.distinct_counts(),
        "n_top_word": top_word_counts,
        "n_doubled_words": words.total(np.diff(words.terms, prepend=-1) == 0),
        "n_letter_words": words.total_by_entry(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_upper_words": words.total_by_entry(pc.utf8_is_upper(words.vocabulary)),
        "n_digits": words.total_by_entry(_count_ascii(words.vocabulary, b"0123456789")),
        "n_bullet_lines": lines.total_by_entry(
            pc.match_substring_regex(lines.vocabulary, r"^\s*[-*•‣◦▪]")
        ),
        "n_ellipsis_lines": lines.total_by_entry(
            pc.match_substring_regex(lines.vocabulary, r"(\.\.\.|…)\s*$")
        ),
    }


def _count_ascii(strings: pa.Array, characters: bytes) -> np.ndarray:
    data, offsets = get_string_buffers(strings)
    return np.diff(
        lengths_to_offsets(np.isin(np.arange(256), list(characters))[data])[offsets]
    )


def _in_repeated_window(words: Tokens) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs more than once in the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = words.terms[starts]
    for offset in (1, 2):
        ngram_ids = words.followed_by(ngram_ids, words.codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts] = is_covered[starts + 1] = is_covered[starts + 2] = True
    return is_covered
