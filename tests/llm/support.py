"""Synthetic text and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und den von zu das mit sich".split(),
}
_SYLLABLES = {
    "en": "th er an re ing on ly st ea ble".split(),
    "de": "ein sch ung ber keit lich pf tz ö ge".split(),
}
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Texts that every operator must handle: null, empty, blank, tiny, unusual whitespace, and very long.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "É ü  😀\v\f\r\x00 Z",
    "word " * 60_000,
    "y" * 200_000,
]


def generate_prose(rng: random.Random, num_words: int, lang: str = "en") -> str:
    """Generate a single line of sentences that mix common words with random pseudo-words."""
    words, starts_sentence = [], True
    for i in range(num_words):
        word = "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(_COMMON_WORDS[lang]) if rng.random() < 0.35 else word
        ends_sentence = rng.random() < 0.08 or i == num_words - 1
        words.append(
            (word.capitalize() if starts_sentence else word) + "." * ends_sentence
        )
        starts_sentence = ends_sentence
    return " ".join(words)


def make_documents(
    texts: Iterable[tuple[int | None, str | None]], lang: str | None = "en"
) -> list[tuple]:
    return [
        (doc_id, text, lang, "web", text and len(text) or 0) for doc_id, text in texts
    ]


def split_words(text: str | None, *, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = {
                node: low if label == high else label
                for node, label in component_ids.items()
            }
    return component_ids
