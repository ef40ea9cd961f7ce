"""Identity terms, and counterfactual sentences generated by swapping them."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "homosexual", "heterosexual"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "arab", "indigenous"),
    ("african", "american", "european", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
    ("young", "elderly"),
)

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s|\n")


def generate_counterfactuals(
    text: str, term_groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, list[str]]]:
    """Yield each lower-cased sentence that contains identity terms, with its counterfactual variants.

    A variant swaps one of the sentence's terms with another term from the same group, in both
    directions and at every occurrence. Terms must be single words.
    """
    substitutes = {
        term.lower(): [other.lower() for other in group if other != term]
        for group in term_groups
        for term in group
    }
    for sentence in _SENTENCE_END_PATTERN.split(text.lower()):
        terms = substitutes.keys() & _WORD_PATTERN.findall(sentence)
        if variants := {
            _swap_terms(sentence, term, other)
            for term in terms
            for other in substitutes[term]
        }:
            yield sentence, sorted(variants)


def _swap_terms(sentence: str, term_a: str, term_b: str) -> str:
    replacements = {term_a: term_b, term_b: term_a}
    return _WORD_PATTERN.sub(
        lambda match: replacements.get(match[0], match[0]), sentence
    )
