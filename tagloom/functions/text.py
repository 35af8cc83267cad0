"""Column functions for text measurement and basic normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.html import strip_html

# Maximum sentence encoder input length, in code points.
ENCODER_CHARS = 1_000

# The code points with Unicode's White_Space property.
_LATIN_SPACES = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0)
_OTHER_SPACES = (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
_WHITE_SPACE = "".join(map(chr, _LATIN_SPACES + _OTHER_SPACES))


def text_length(text: Column) -> Column:
    """Return the length in code points, or 0 for null."""
    return F.coalesce(F.length(text), F.lit(0))


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest (null for null input), so texts can be compared without shuffling them."""
    return F.unhex(F.sha2(text, 256))


def split_on_space(text: Column) -> Column:
    """Split on Unicode whitespace. Returns an empty array for null or blank text."""
    return F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"\P{IsWhite_Space}+"), 0
    )


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode rules. The collation makes the result independent of the executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def lower_and_trim(text: Column) -> Column:
    """Lowercase and trim leading and trailing Unicode whitespace."""
    return F.btrim(lower_case(text), F.lit(_WHITE_SPACE))


def minimal_text(raw_text: Column) -> Column:
    """Apply minimal cleaning for sentence encoders: strip HTML, lowercase and trim."""
    return lower_and_trim(strip_html(raw_text))


def encoder_text(text: Column, max_chars: int = ENCODER_CHARS) -> Column:
    """Truncate text to fit the input window of a sentence encoder."""
    return F.substring(text, 1, max_chars)


def report_text(raw_text: Column) -> Column:
    """Normalise text for the term reports: replace anything in angle brackets with a space and lowercase."""
    # Match and restore an unclosed bracket too, so that each later bracket does not rescan to the end of the text.
    return lower_case(F.regexp_replace(raw_text, r"<[^>]++>|(<[^>]*+\z)", " $1"))


def type_token(doc_type: Column) -> Column:
    """Convert the document type to a token such as doctype_bid_notice. Returns null for a null or empty type."""
    return F.when(
        doc_type != "",
        F.concat(F.lit("doctype_"), F.translate(lower_case(doc_type), " ", "_")),
    )
