"""Document-level text quality features for any language with whitespace-delimited words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmill.llm.batches import Words, list_array, parent_indices, text_slices

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "upper_case_characters",
    "digit_characters",
    "symbol_characters",
    "short_words",
    "words_without_letters",
    "words_ending_sentences",
    "words_ending_clauses",
    "distinct_words",
    "commonest_word",
    "words_equal_to_previous",
    "repeated_word_pairs",
    "repeated_lines",
    "lines_ending_sentences",
)


def text_statistics(text: Column) -> Column:
    """Compute the :data:`STATISTICS` array for non-null text. All but ``log_*`` are fractions."""

    @F.arrow_udf("array<float>")
    def statistics(texts: pa.Array) -> pa.Array:
        matrices = [np.zeros((0, len(STATISTICS))), *map(measure, text_slices(texts))]
        values = np.concatenate(matrices).astype(np.float32).ravel()
        return list_array(values, np.arange(len(texts) + 1) * len(STATISTICS))

    return statistics(text)


def measure(texts: pa.Array) -> np.ndarray:
    """Compute one row of :data:`STATISTICS` per text. Texts without words get all zeros."""
    words = Words.of(texts)
    stats = (
        _character_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(texts, words.counts)
    )
    return np.column_stack([stats[name] for name in STATISTICS])


def _character_statistics(words: Words) -> dict[str, np.ndarray]:
    """Compute character features once per distinct word, then aggregate them per text."""

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        cumulative = np.cumsum(
            word_values.to_numpy(zero_copy_only=False)[words.codes], dtype=np.int64
        )
        return np.diff(np.concatenate([[0], cumulative])[words.offsets])

    lengths = pc.utf8_length(words.distinct)
    n_chars = sum_per_text(lengths)
    n_words = np.maximum(words.counts, 1)

    def char_fraction(pattern: str) -> np.ndarray:
        return sum_per_text(
            pc.count_substring_regex(words.distinct, pattern)
        ) / np.maximum(n_chars, 1)

    def word_fraction(pattern: str) -> np.ndarray:
        return sum_per_text(pc.match_substring_regex(words.distinct, pattern)) / n_words

    return {
        "log_words": np.log1p(words.counts),
        "log_word_length": np.log1p(n_chars / n_words),
        "upper_case_characters": char_fraction(r"\p{Lu}"),
        "digit_characters": char_fraction(r"\pN"),
        "symbol_characters": char_fraction(r"[^\pL\pN\pM.,]"),
        "short_words": sum_per_text(pc.less_equal(lengths, 3)) / n_words,
        "words_without_letters": word_fraction(r"^\PL+$"),
        "words_ending_sentences": word_fraction(r"[.!?]$"),
        "words_ending_clauses": word_fraction(r"[,;:]$"),
    }


def _repetition_statistics(words: Words) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    text_idx = parent_indices(words.counts)
    codes = words.codes.astype(np.int64)
    n_distinct, mode_counts = _distinct_and_mode_counts(text_idx, codes, n_texts)

    same_text = text_idx[1:] == text_idx[:-1]
    bigram_text_idx = text_idx[1:][same_text]
    left = codes[:-1][same_text]
    right = codes[1:][same_text]
    bigram_codes = pa.array(left << 32 | right).dictionary_encode().indices.to_numpy()
    n_distinct_bigrams, _ = _distinct_and_mode_counts(
        bigram_text_idx, bigram_codes, n_texts
    )
    return {
        "distinct_words": n_distinct / n_words,
        "commonest_word": np.maximum(mode_counts - 1, 0) / n_words,
        "words_equal_to_previous": np.bincount(
            bigram_text_idx[left == right], minlength=n_texts
        )
        / n_words,
        "repeated_word_pairs": (n_words - 1 - n_distinct_bigrams) / n_words,
    }


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split_texts.flatten())
    non_empty = pc.not_equal(lines, "")
    text_idx = pc.list_parent_indices(split_texts).filter(non_empty).to_numpy()
    lines = lines.filter(non_empty)

    n_lines = np.bincount(text_idx, minlength=len(texts))
    n_distinct, _ = _distinct_and_mode_counts(
        text_idx, lines.dictionary_encode().indices.to_numpy(), len(texts)
    )
    ends_sentence = pc.match_substring_regex(lines, r"[.!?]$").to_numpy(
        zero_copy_only=False
    )
    divisor = np.maximum(n_lines, 1)
    return {
        "log_words_per_line": np.log1p(n_words / divisor),
        "repeated_lines": (n_lines - n_distinct) / divisor,
        "lines_ending_sentences": np.bincount(
            text_idx[ends_sentence], minlength=len(texts)
        )
        / divisor,
    }


def _distinct_and_mode_counts(
    text_idx: np.ndarray, codes: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct codes and the count of the most frequent code per text."""
    keys, counts = np.unique(text_idx << 32 | codes, return_counts=True)
    mode_counts = np.zeros(texts, np.int64)
    np.maximum.at(mode_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=texts), mode_counts
