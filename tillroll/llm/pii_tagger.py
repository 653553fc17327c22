"""Tagging of unstructured PII with a conditional random field (CRF) over word shapes.

The model uses only a word's shape (`Xx,` or `(999)`) and whether it is a cue such as a title, never
the word itself. It does not memorize names, so a small training set is enough. Each line is a
sequence.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tillroll.llm.arrays import Words
from tillroll.llm.crf import Crf, Sequences
from tillroll.llm.documents import WORD, sanitize_text
from tillroll.llm.pii_examples import (
    KINDS,
    PLAUSIBILITY_PATTERNS,
    generate_labelled_examples,
)
from tillroll.llm.spans import Span

MAX_TRAINING_ROWS = 10_000

# Cue words that introduce, form part of or rule out PII, grouped by category. Covers English,
# German, French and Spanish.
_CUES = {
    "title": (
        "mr mrs ms miss dr doctor prof professor herr herrn frau madame monsieur mme "
        "sr sra señor señora"
    ),
    "greeting": "dear hello hallo bonjour hola",
    "role": "sir madam customer customers team colleagues friends reader user everyone world",
    "closing": "regards sincerely grüße grüßen cordialement atentamente",
    "contact": "contact attn author patient",
    "signing": "signed written",
    "agent": "by",
    "name": "name nom nombre",
    "street": "street st road rd avenue ave lane boulevard blvd drive",
    "way": "rue calle avenida",
    "birth": "born birth birthday dob geboren geburtsdatum né née naissance nacido nacida",
    "month": (
        "january february march april may june july august september october november december"
    ),
    "phone": "phone tel telephone mobile fax call telefon tél téléphone teléfono",
    "bank": "iban account card konto compte cuenta",
    "identity": "ssn passport reisepass ausweis passeport pasaporte dni",
    "goods": "order invoice tracking serial isbn version",
    "number": "number nr nummer numéro número",
}
_WORD_TO_CUE = {word: cue for cue, words in _CUES.items() for word in words.split()}

# Cues matched by regex: German street names, and IPv6 or MAC addresses.
_CUE_PATTERNS = {
    "compound": r"\pL(?:straße|strasse|gasse|allee|platz|weg)$",
    "hexadecimal": r"^[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}$",
}

_PUNCTUATION = ".,;:!?\"'*#$%&<>"
_SHAPE_LENGTH = 32
_WORD = re.compile(WORD)


@dataclass(frozen=True)
class PiiTagger:
    """BIO tagger. Label 0 is non-PII, `2k + 1` begins a span of kind `k` and `2k + 2` continues it.

    Attributes:
        plausible: Optional regex per kind that a decoded span must fully match to be kept.
    """

    kinds: Sequence[str]
    field: Crf
    plausible: Mapping[str, str]

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, Iterable[Span]]], kinds: Sequence[str]
    ) -> "PiiTagger":
        """Train on texts and their spans. A word that overlaps a span is labelled as part of it."""
        labels = []
        for text, spans in examples:
            word_bounds = [match.span() for match in _WORD.finditer(text)]
            word_labels = np.zeros(len(word_bounds), int)
            for kind, start, end in spans:
                first_index = bisect_right(
                    word_bounds, start, key=lambda bounds: bounds[1]
                )
                span_labels = word_labels[
                    first_index : bisect_left(
                        word_bounds, end, key=lambda bounds: bounds[0]
                    )
                ]
                span_labels[:] = 2 * kinds.index(kind) + 2
                span_labels[:1] -= 1
            labels += word_labels.tolist()
        lines, _ = _tokenize_lines(
            pa.array([text for text, _ in examples], pa.string())
        )
        return cls(kinds, Crf.fit(lines, np.array(labels, int), 2 * len(kinds) + 1), {})

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans, sorted by kind and start, with outer punctuation stripped."""
        lines, text_offsets = _tokenize_lines(texts)
        labels = self.field.decode(lines)
        spans_by_row = [[] for _ in range(len(texts))]
        tagged_rows = (
            np.searchsorted(text_offsets, np.flatnonzero(labels), side="right") - 1
        )
        for row in np.unique(tagged_rows).tolist():
            word_labels = labels[text_offsets[row] : text_offsets[row + 1]]
            spans_by_row[row] = self._spans(texts[row].as_py(), word_labels.tolist())
        return spans_by_row

    def _spans(self, text: str, labels: list[int]) -> list[Span]:
        candidates, prev_label = [], 0
        for word, label in zip(_WORD.finditer(text), labels):
            if label and label % 2 == 0 and prev_label in (label - 1, label):
                candidates[-1][2] = word.end()
            elif label:
                candidates.append([(label - 1) // 2, *word.span()])
            prev_label = label
        spans = []
        for kind_id, start, end in sorted(candidates):
            start = end - len(text[start:end].lstrip(_PUNCTUATION))
            end = start + len(text[start:end].rstrip(_PUNCTUATION))
            if regex.fullmatch(
                self.plausible.get(self.kinds[kind_id], ".+"), text[start:end]
            ):
                spans.append(Span(self.kinds[kind_id], start, end))
        return spans


@cache
def default_tagger() -> PiiTagger:
    """Return the tagger trained on the built-in synthetic examples."""
    return replace(
        PiiTagger.fit(generate_labelled_examples(), KINDS),
        plausible=PLAUSIBILITY_PATTERNS,
    )


def train_tagger(
    labelled_docs: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> PiiTagger:
    """Train a tagger for the kinds in a small table of `text` and `spans` (`kind`, `start`, `end`).

    Null texts and span lists are treated as empty. Raises `ValueError` if the table has more than
    `max_rows` rows.
    """
    rows = labelled_docs.select(sanitize_text(), "spans").take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"the labelled table has over {max_rows} rows")
    examples = [
        (
            text,
            [
                Span(span.kind, span.start, span.end)
                for span in spans
                if span and None not in span
            ],
        )
        for text, spans in ((text, spans or []) for text, spans in rows)
    ]
    return PiiTagger.fit(
        examples, sorted({span.kind for _, spans in examples for span in spans})
    )


def _tokenize_lines(texts: pa.Array) -> tuple[Sequences, np.ndarray]:
    """Return one feature sequence per line, and each text's offsets into the flattened words."""
    lines = pc.split_pattern(texts, "\n")
    words = Words.of(lines.values)
    forms = _forms(words.distinct).dictionary_encode()
    attributes = [
        _attributes(*form.split(" ")) for form in forms.dictionary.to_pylist()
    ]
    sequences = Sequences(
        attributes, forms.indices.to_numpy()[words.ids], words.offsets
    )
    return sequences, words.offsets[lines.offsets.to_numpy()]


def _forms(words: pa.Array) -> pa.Array:
    """Return each word's shape and cue category, separated by a space."""
    shapes = words
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "x"),
        (r"\p{Lu}+", "X"),
        (r"\p{Nd}", "9"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    normalized = pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))
    cues = pa.array(_WORD_TO_CUE.values()).take(
        pc.index_in(normalized, pa.array(_WORD_TO_CUE.keys()))
    )
    for cue, pattern in _CUE_PATTERNS.items():
        cues = pc.if_else(pc.match_substring_regex(normalized, pattern), cue, cues)
    shapes = pc.utf8_slice_codeunits(shapes, 0, _SHAPE_LENGTH)
    return pc.binary_join_element_wise(shapes, cues.fill_null("none"), " ")


def _attributes(shape: str, cue: str) -> list[str]:
    stripped_shape = shape.strip(_PUNCTUATION)
    trailing_punct = shape[len(shape.rstrip(_PUNCTUATION)) :][-1:]
    return [
        f"shape={stripped_shape}",
        f"outline={re.sub('9+', '9', stripped_shape)}",
        f"initial={stripped_shape[:1]}",
        f"digits={stripped_shape.count('9').bit_length()}",
        f"ending={trailing_punct}",
        f"cue={cue}",
        f"cue and ending={cue}{trailing_punct}",
    ]
