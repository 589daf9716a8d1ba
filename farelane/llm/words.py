"""Column expressions for tokenizing and normalizing text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A term is a sequence of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses the faster, equivalent `F.lower`."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def extract_matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regex pattern, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def terms(text: Column | str) -> Column:
    """Tokenize text into terms, preserving order and lowercasing ASCII letters."""
    return F.transform(extract_matches(text, TERM_PATTERN), ascii_lower)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse whitespace to single spaces and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s{2,}|[\x09-\x0D]", " "))
