"""Synthetic PII training examples for unlabelled corpora.

Random values of each PII kind, along with similar-looking hard negatives, are inserted between words sampled from
the corpus, with or without a preceding context keyword. No value is taken from a real person.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapferry.llm.identifiers import (
    CONTEXT_KEYWORDS,
    NON_PII_KEYWORDS,
    PII_KINDS,
    UNITS,
    Span,
    iban_remainder,
    passes_luhn,
)
from snapferry.llm.tasks import distinct_sample, sanitize_text, ship_package

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Template placeholders: # is any digit, N is a digit from 2 to 9, and x is a hex digit.
_PHONE_TEMPLATES = (
    "+1 (###) ###-####|+1-N##-###-####|+N# ## #### ####|+N# # ## ## ## ##|+N# ### #######|+N##########|(N##) ###-####|"
    "N##-###-####|N##.###.####|0## #### ####|0# ## ## ## ##|0###/#######|1-N##-###-####"
).split("|")
_CARD_TEMPLATES = "#### #### #### ####|####-####-####-####|################|################|3### ###### #####".split(
    "|"
)
_IPV6_TEMPLATES = (
    "2xxx:xxx:xxxx:x:xxxx:xxxx:xx:xxxx|2xxx:xxx::xxxx|fe80::xxxx:xxx:xxxx:xxxx".split(
        "|"
    )
)
_NON_PII_TEMPLATES = (
    "19##-0#-1#|20##-1#-2# 1#:3#:0#|1#/0#/20##|2#.0#.19##|19##-20##|19## 19## 20## 20##|#.##.####|#.########|"
    "N# ### ###|N.###.###|###-###|978-#-###-#####-#|978##########|1#########|1############|N######|N#######|"
    "## ## # ### ## #|# # # # # # # # #|##.# ##.# ###.# ##.#|##.###### -##.######|1#:2#:3#|N####-####|(19##) ###-###"
).split("|")
# These formats can only be classified by the preceding context keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ["N#########", "N##-####", "N## ### ###"],
    "national_id": ["N########", "N## ## ####"],
}
_PLACEHOLDER_CHARS = {"#": string.digits, "N": "23456789", "x": "0123456789abcdef"}
_KEY_PREFIXES = ("sk_", "key-", "tok_", "AK")
_CONNECTORS = (" ", " ", ": ", " is ", " = ", " no. ", " number ", " #")
_ENDINGS = ("", "", "", "", "", ".", ",", ";", "!", "?", "*", "\n", ".\n")
_CARRIER_CHARS, _VALUES_PER_TEXT = 300, 6


def generate_synthetic_examples(
    docs_df: DataFrame, texts: int = 2500, max_source_docs: int = 500
) -> DataFrame:
    """Generate `texts` examples with labelled `spans`, using words from the start of up to `max_source_docs` documents.

    Only alphabetic words are used as filler, since other tokens could contain unlabelled PII. The result does not
    depend on input row order. If the documents have no usable words, the values are generated without filler.
    """
    prefixes_df = distinct_sample(
        docs_df.select(substring(sanitize_text(), 1, _CARRIER_CHARS).alias("text")),
        max_source_docs,
    )
    words = [
        word
        for row in prefixes_df.collect()
        for word in row.text.split()
        if word.rstrip(".,").isalpha()
    ] or [""]
    schema = to_arrow_schema(StructType.fromDDL(LABELLED_SCHEMA))

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            examples = (
                _ExampleGenerator(seed).example(words)
                for seed in batch["id"].to_pylist()
            )
            yield pa.RecordBatch.from_pylist(
                [{"text": text, "spans": spans} for text, spans in examples], schema
            )

    ship_package(docs_df.sparkSession)
    return docs_df.sparkSession.range(texts).mapInArrow(
        generate_batches, LABELLED_SCHEMA
    )


class _ExampleGenerator(Random):
    def example(self, words: Sequence[str]) -> tuple[str, list[Span]]:
        text, spans = "", []
        for _ in range(_VALUES_PER_TEXT):
            text += "".join(
                f"{word} "
                for word in self.choices(words, k=self.choice((0, 1, 3, 6, 9, 12)))
            )
            kind = self.choice(PII_KINDS) if self.random() < 0.55 else None
            value, needs_keyword = self._personal(kind) if kind else self._harmless()
            quote = (
                self.choice(("", '"', "'"))
                if len(value) > 19 and " " not in value
                else ""
            )
            if needs_keyword or self.random() < 0.4:
                text += self.choice(
                    CONTEXT_KEYWORDS[kind] if kind else NON_PII_KEYWORDS
                ) + self.choice(_CONNECTORS)
            text += quote
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            unit = f" {self.choice(UNITS)}" if not kind and self.random() < 0.15 else ""
            text += f"{value}{quote}{unit}{self.choice(_ENDINGS)} "
        upper_text = text.upper()
        return (
            upper_text
            if self.random() < 0.05 and len(upper_text) == len(text)
            else text
        ).rstrip(), spans

    def _personal(self, kind: str) -> tuple[str, bool]:
        """Return a random PII value of this kind, and whether it needs a context keyword to be identified."""
        if kind in _AMBIGUOUS_TEMPLATES and self.random() < 0.25:
            return self._filled(_AMBIGUOUS_TEMPLATES[kind]), True
        if kind == "secret":
            if self.random() < 0.3:
                return (
                    self.choice(_KEY_PREFIXES)
                    + self._run(string.ascii_letters + string.digits, 18, 40)
                    + "7",
                    False,
                )
            return self._digest(), True
        generators = {"email": self._email, "card": self._card, "iban": self._iban}
        templates = {
            "ip": _IPV6_TEMPLATES,
            "phone": _PHONE_TEMPLATES,
            "national_id": ["###-##-####"],
        }
        return (
            generators[kind]() if kind in generators else self._filled(templates[kind])
        ), False

    def _harmless(self) -> tuple[str, bool]:
        """Return a hard negative, and whether it needs a context keyword to be distinguished from PII."""
        draw = self.random()
        if draw < 0.5:
            return self._filled(_NON_PII_TEMPLATES), False
        if draw < 0.7:
            return (
                self._run(string.digits, 7, 20)
                if self.random() < 0.6
                else self._filled(_CARD_TEMPLATES + _PHONE_TEMPLATES[7:9])
            ), True
        if draw < 0.82:
            return self._digest(), self.random() < 0.6
        name_a = self._name()
        name_b = self._name()
        year = self.randrange(1900, 2030)
        random_uuid = uuid.UUID(int=self.getrandbits(128))
        values = (
            f"{name_a} at {name_b}.com",
            f"{name_a}_{name_b}_{year}",
            f"/{name_a}/{year}/{name_b}-{name_a}",
            str(random_uuid),
        )
        return (
            self.choice(
                (*values, self._filled(["XL## ## #### ####", "AB###############"]))
            ),
            False,
        )

    def _filled(self, templates: Sequence[str]) -> str:
        return "".join(
            self.choice(_PLACEHOLDER_CHARS.get(char, char))
            for char in self.choice(templates)
        )

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _name(self) -> str:
        return self._run(string.ascii_lowercase, 3, 10)

    def _digest(self) -> str:
        return self._filled(["x" * 32, "x" * 40, "x" * 64])

    def _email(self) -> str:
        at, dot = self.choice(
            [
                ("@", "."),
                (" at ", " dot "),
                (" [at] ", " [dot] "),
                ("(at)", "."),
                (" @ ", "."),
            ]
        )
        local_part = self._name() + self.choice(
            ("", "", "é", f".{self._name()}", str(self.randrange(100)))
        )
        return f"{local_part}{at}{self._name()}{dot}{self.choice(('com', 'org', 'de', f'co{dot}uk'))}"

    def _card(self) -> str:
        """Return a random card number. Some fail the Luhn check, since a mistyped number is still sensitive."""
        prefix = self._filled(_CARD_TEMPLATES)[:-1]
        digits = "".join(filter(str.isdigit, prefix))
        check_digit = next(
            digit for digit in string.digits if passes_luhn(digits + digit)
        )
        return prefix + (
            check_digit if self.random() < 0.7 else self.choice(string.digits)
        )

    def _iban(self) -> str:
        country = self.choice(("DE", "FR", "ES", "GB", "NL"))
        bban = self._run(string.digits, 14, 23)
        bban = (
            self._run(string.ascii_uppercase, 4, 4) + bban[4:]
            if country in ("GB", "NL")
            else bban
        )
        iban = f"{country}{98 - iban_remainder(f'{country}00{bban}'):02d}{bban}"
        return self.choice(("", " ")).join(
            iban[i : i + 4] for i in range(0, len(iban), 4)
        )
