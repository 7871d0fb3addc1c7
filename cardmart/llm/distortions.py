"""Text augmentations that alter words while preserving punctuation.

A clean corpus has no gibberish, keyword stuffing or rare languages for a scorer to learn from, so these
augmentations simulate them. They are unlabelled: the labelling functions vote on them like any other text.
"""

from __future__ import annotations

import random
import re
import string

_WORD = re.compile(r"[^\W\d_]+")
_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnpqrstvwxz"


def _match_case(original: str, word: str) -> str:
    return word.capitalize() if original[0].isupper() else word.lower()


def enciphered(text: str, chance: random.Random) -> str:
    """Simulate an unknown language with a substitution cipher that permutes vowels and consonants separately."""
    alphabet = _VOWELS + _CONSONANTS
    cipher = "".join(
        chance.sample(_VOWELS, len(_VOWELS))
        + chance.sample(_CONSONANTS, len(_CONSONANTS))
    )
    return text.translate(
        str.maketrans(alphabet + alphabet.upper(), cipher + cipher.upper())
    )


def scrambled(text: str, chance: random.Random) -> str:
    """Replace each word with random letters."""
    letters = chance.choice([_CONSONANTS, string.ascii_lowercase])
    return _WORD.sub(
        lambda match: _match_case(
            match[0], "".join(chance.choices(letters, k=chance.randint(2, 9)))
        ),
        text,
    )


def stuffed(text: str, chance: random.Random) -> str:
    """Simulate keyword stuffing by replacing every word with one of a few sampled from the original or enciphered text."""
    vocabulary = sorted(
        set(_WORD.findall(chance.choice([text, enciphered(text, chance)])))
    )
    keywords = chance.sample(vocabulary, min(chance.randint(5, 40), len(vocabulary)))
    return _WORD.sub(lambda match: _match_case(match[0], chance.choice(keywords)), text)


def distort_text(text: str, seed: int) -> str:
    """Apply a randomly chosen distortion. The result is deterministic for a given text and seed."""
    rng = random.Random(seed)
    return rng.choice([enciphered, scrambled, stuffed])(text, rng)
