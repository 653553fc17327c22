"""PII detection and masking: regexes for structured formats, a trained tagger for the rest."""

from collections.abc import Container, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillroll.llm.documents import sanitize_text
from tillroll.llm.pii_tagger import PiiTagger, default_tagger
from tillroll.llm.spans import (
    SPANS_TYPE,
    Span,
    blank_spans,
    mask_spans,
    find_uncovered_spans,
    span_lists,
)
from tillroll.llm.workers import make_text_udf


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Regex and validator for each structured format. The lookbehinds do not affect the matches. They
# avoid retrying the pattern at every position in a long run of letters or digits.
_PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)

# Kinds reported for regex matches that only pass validation once an adjacent span is blanked out.
_ADJACENT_KINDS = {"phone": "telephone", "card": "account", "ip": "device"}


def find_pii(docs: DataFrame, tagger: PiiTagger | None = None) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by kind and then start offset.

    Null or empty texts have no spans. The kinds are `email`, `ip`, `card` (passing the Luhn check)
    and `phone` (with a country code), followed by the tagger's kinds. The default tagger detects
    `name`, `address`, `birthdate`, `idnumber`, `telephone`, `account` and `device` (an IPv6 or MAC
    address). Spans of different kinds may overlap, but tagger spans that are fully covered by regex
    matches are omitted.

    A card number, phone number or IP address fails validation if its match includes adjacent
    digits. If those digits belong to another span, it is still detected, as `account`, `telephone`
    or `device` respectively.
    """
    tagger = tagger or default_tagger()
    find_spans_udf = make_text_udf(
        docs.sparkSession, lambda texts: span_lists(_spans(texts, tagger)), SPANS_TYPE
    )
    return docs.select("doc_id", find_spans_udf(sanitize_text()).alias("spans"))


def mask_pii(
    docs: DataFrame, tagger: PiiTagger | None = None, length_column: str | None = None
) -> DataFrame:
    """Replace the spans detected by `find_pii` with `[KIND]`. Null texts stay null.

    Args:
        length_column: Column to update with the new length in code points when the text changes.
    """
    tagger = tagger or default_tagger()

    def mask_texts(texts: pa.Array) -> pa.Array:
        pairs = zip(texts, _spans(texts, tagger))
        masked_texts = [
            mask_spans(text.as_py(), spans) if spans else None for text, spans in pairs
        ]
        return pa.array(masked_texts, pa.string())

    masked_text = make_text_udf(docs.sparkSession, mask_texts, "string")(
        sanitize_text()
    )
    columns = {"text": coalesce(masked_text, "text")}
    if length_column:
        length = F.length(masked_text).cast(docs.schema[length_column].dataType)
        columns[length_column] = coalesce(length, length_column)
    return docs.withColumns(columns)


def _spans(texts: pa.Array, tagger: PiiTagger) -> Iterator[list[Span]]:
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    kinds = [*PATTERN_KINDS, *tagger.kinds, *_ADJACENT_KINDS.values()]
    for value, is_candidate, spans in zip(texts, may_match, tagger.tag(texts)):
        if is_candidate:
            text = value.as_py()
            pattern_spans = _find_pattern_spans(text, PATTERN_KINDS)
            spans = pattern_spans + find_uncovered_spans(spans, pattern_spans)
            spans += _find_adjacent_spans(text, spans)
        yield sorted(spans, key=lambda span: (kinds.index(span.kind), span.start))


def _find_adjacent_spans(text: str, spans: list[Span]) -> list[Span]:
    adjacent_spans = (
        _find_pattern_spans(blank_spans(text, spans), _ADJACENT_KINDS) if spans else []
    )
    return [span._replace(kind=_ADJACENT_KINDS[span.kind]) for span in adjacent_spans]


def _find_pattern_spans(text: str, kinds: Container[str]) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _PATTERNS.items()
        if kind in kinds
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
