"""Parsing of return notes, which staff enter as 'free text - approver'.

Notes are split on every ASCII hyphen, so a hyphenated word shifts the field positions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace

from tillroll.functions.text import split_field, trim_spaces

NOTES_SEPARATOR = "-"

_SIGNATURE = r"\p{Pd}\s*+(?:\p{Lu}[\p{L}\p{M}.'-]*+\s*+){1,4}\z"
_CLAUSE = r"[\p{L}\p{M}]++(?:[ '-][\p{L}\p{M}]++)*+"


def extract_free_text(notes: Column) -> Column:
    """Extract the first field of the notes without trimming it."""
    return split_field(notes, NOTES_SEPARATOR, 0)


def extract_approver(notes: Column) -> Column:
    """Extract the second field of the notes with spaces trimmed, or null if it is missing."""
    return trim_spaces(split_field(notes, NOTES_SEPARATOR, 1))


def clauses(notes: Column) -> Column:
    """Split the notes into an array of lowercase clauses, collapsing repeated spaces.

    Punctuation and digits delimit clauses, and any trailing signature is removed. Unlike
    `extract_free_text`, this keeps hyphenated words and the text after them.
    """
    body = lower(regexp_replace(notes, _SIGNATURE, ""))
    return regexp_extract_all(regexp_replace(body, "  +", " "), lit(_CLAUSE), 0)
