"""Heuristic labelling functions that vote on whether a text is prose, and hashed features for a scorer.

Both rely on token shapes and on word and letter statistics from the corpus itself (see
``lexicon``), so no per-language word lists are required.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cardmart.llm.arrays import mix64, generate_odd_constants, sizes_to_segment_ids
from cardmart.llm.lexicon import Lexicon
from cardmart.llm.tokens import Tokens
from cardmart.llm.words import DIGIT, LOWER, SPACE, STOP, SYMBOL, UNSPACED, UPPER

GOOD, ABSTAIN, BAD = 1, 0, -1

_SHORT_TOKEN_LENGTH = 3
# Minimum token counts for reliable spelling and vocabulary statistics.
_SPELLING_TOKENS, _VOCABULARY_TOKENS = 8, 30

# Sparse matrix entries in coordinate (COO) format: text index, feature hash and value.
Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def _vote(bad: np.ndarray, good: np.ndarray | bool = False) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)).astype(np.int8)


class SurfaceFeatures:
    """Text statistics used by the labelling functions and the scorer. Array attributes have one entry per text."""

    def __init__(self, texts: Sequence[str], lexicon: Lexicon) -> None:
        self.tokens = tokens = Tokens(texts)
        self.pair_variety = tokens.variety(
            3 * tokens.hashes + tokens.before(tokens.hashes)
        )[0]
        self.word_variety = tokens.variety(tokens.words)[0]
        # In prose, vocabulary size grows at least as fast as the square root of the text length.
        self.richness = self.word_variety * np.sqrt(tokens.counts)
        self.common = lexicon.common_share(tokens)
        # Only check spelling for basic Latin text, so that rare scripts are not misclassified as noise.
        is_basic_latin, is_vowelless = tokens.spelling
        check_spelling = (tokens.share(is_basic_latin) > 0.8) & (
            tokens.counts >= _SPELLING_TOKENS
        )
        self.strange = check_spelling * lexicon.strange_share(tokens)
        self.vowelless = check_spelling * tokens.share(is_vowelless)

    def votes(self) -> dict[str, np.ndarray]:
        """Return each labelling function's vote per text. They overlap by design, as agreement indicates accuracy."""
        tokens = self.tokens
        token_counts = tokens.counts
        ratio = tokens.share
        has_enough_tokens = tokens.counts >= _VOCABULARY_TOKENS
        has_symbol = tokens.having(SYMBOL)
        has_lowercase = tokens.having(LOWER, UNSPACED)
        has_punctuation_run = (
            (tokens.last < DIGIT) & (tokens.next_to_last < DIGIT) & (tokens.lengths > 1)
        )
        is_plain_word = (
            has_lowercase & ~has_symbol & ~has_punctuation_run & ~tokens.repeated
        )
        short_word_ratio = ratio(
            is_plain_word & (tokens.lengths <= _SHORT_TOKEN_LENGTH)
        )
        plain_word_ratio = ratio(is_plain_word)
        sentence_end_ratio = ratio(is_plain_word & (tokens.last == STOP))
        # Foreign languages also have unfamiliar spelling, but unlike random letters they repeat words.
        is_misspelled = (self.strange > 0.85) & (self.word_variety > 0.85)
        lacks_vowels = self.vowelless > 0.5
        has_small_vocabulary = has_enough_tokens & (self.richness < 2.5)
        is_keyword_stuffed = (
            has_enough_tokens & (self.common < 0.05) & (self.richness < 4)
        )
        is_gibberish = (
            is_misspelled | lacks_vowels | has_small_vocabulary | is_keyword_stuffed
        )
        is_fluent = (plain_word_ratio > 0.7) & (self.pair_variety > 0.5) & ~is_gibberish
        return {
            "symbols": _vote(ratio(has_symbol) > 0.25),
            "wordless_tokens": _vote(
                ratio(~tokens.having(LOWER, UPPER, UNSPACED)) > 0.3
            ),
            "capitals": _vote(
                ratio(tokens.having(UPPER) & ~has_lowercase & (tokens.lengths > 2))
                > 0.4
            ),
            "piled_punctuation": _vote(ratio(has_punctuation_run) > 0.3),
            "stutter": _vote(ratio(tokens.repeated) > 0.3),
            "repeated_phrases": _vote((self.pair_variety < 0.4) & (token_counts >= 10)),
            "dominant_token": _vote(
                (tokens.variety(tokens.hashes)[1] > 0.3) & (token_counts >= 20)
            ),
            "unfamiliar_spelling": _vote(is_misspelled),
            "words_without_vowels": _vote(lacks_vowels),
            "small_vocabulary": _vote(has_small_vocabulary),
            "repeated_rare_words": _vote(is_keyword_stuffed),
            "plain_words": _vote(
                (plain_word_ratio < 0.6) | is_gibberish,
                good=is_fluent & (plain_word_ratio > 0.8),
            ),
            "function_words": _vote(
                (short_word_ratio < 0.03) & has_enough_tokens,
                good=is_fluent & (short_word_ratio > 0.1),
            ),
            "sentences": _vote(
                (sentence_end_ratio < 0.003) & (token_counts >= 100),
                good=is_fluent & (sentence_end_ratio > 0.02),
            ),
        }

    def form_features(self) -> list[Features]:
        """Return hashed features for token shape unigrams and bigrams, and for binned text-level metrics."""
        tokens = self.tokens
        has_enough_tokens = self.tokens.counts >= _VOCABULARY_TOKENS
        attributes = (
            tokens.kinds & ~np.uint16(1 << SPACE),
            tokens.first,
            tokens.last,
            tokens.next_to_last < DIGIT,
        )
        attributes += (tokens.lengths <= _SHORT_TOKEN_LENGTH, tokens.repeated)
        shapes = mix64(
            sum(
                attribute * multiplier
                for attribute, multiplier in zip(
                    attributes, generate_odd_constants(len(attributes))
                )
            )
        )
        metrics = (
            10 * self.pair_variety,
            4 * self.vowelless,
            np.maximum(20 * self.strange, 14) + 21 * (self.word_variety > 0.85),
            has_enough_tokens
            * (1 + np.minimum(2 * self.richness, 9) + 10 * (self.common < 0.05)),
        )
        text_indices = np.arange(len(has_enough_tokens))
        token_weights = 1 / tokens.counts[tokens.owners]
        bin_hashes = (
            mix64(metric.astype(np.uint64) + salt)
            for metric, salt in zip(metrics, generate_odd_constants(len(metrics)))
        )
        token_features = [
            (tokens.owners, hashes, token_weights)
            for hashes in (shapes, mix64(3 * shapes + tokens.before(shapes)))
        ]
        return token_features + [
            (text_indices, hashes, np.ones(len(text_indices))) for hashes in bin_hashes
        ]

    def lexical_features(self) -> list[Features]:
        """Return hashed word unigram, word bigram and character trigram features, weighted by relative frequency."""
        tokens, (trigrams, letter_counts) = self.tokens, self.tokens.trigrams
        words = tokens.words
        token_weights = 1 / tokens.counts[tokens.owners]
        token_features = [
            (tokens.owners, hashes, token_weights)
            for hashes in (words, mix64(3 * words + tokens.before(words)))
        ]
        return [
            *token_features,
            (
                sizes_to_segment_ids(letter_counts),
                trigrams,
                np.repeat(1 / np.maximum(letter_counts, 1), letter_counts),
            ),
        ]
