"""Extract visible text from HTML using native Spark expressions that run in the JVM."""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom.functions.arrays import constant

# Matches the rest of a tag, up to the first > outside a quoted attribute value.
_TAG_END = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_RAW_CONTENT_START = r"(?:!--|(?i:script|style)[\s/>])"
_MARKUP = (
    r"<(?:"
    rf"(?i:(script|style)(?=[\s/>]){_TAG_END}(?>.*?</\2(?=[\s/>]))[^>]*+>)"
    r"|!--.*?-->"
    rf"|(?!{_RAW_CONTENT_START})[A-Za-z/!?]{_TAG_END}"
    r")"
)
# Matches text up to the next markup. If that markup is unclosed, the match consumes the remaining input
# to avoid repeating a failed search.
_TEXT_SEGMENT = rf"(?s)((?:[^<]++|<(?![A-Za-z/!?]))*+(?:<.*+)??)(?:{_MARKUP}|\z)"
# Variant of _TEXT_SEGMENT for that remaining input, in which only tags are recognised.
_REMAINDER_SEGMENT = rf"(?s)((?:[^<]++|<(?![A-Za-z/!?])|<{_RAW_CONTENT_START})*+(?:<.*+)??)(?:<{_TAG_END}|\z)"

# Spark map lookups are linear scans, so put the common HTML 4 entities first.
NAMED_ENTITIES = {
    name[:-1]: html5[name]
    for name in sorted(
        html5, key=lambda name: (name[:-1] not in name2codepoint, html5[name])
    )
    if name.endswith(";")
}
# HTML interprets numeric character references 128 to 159 as Windows-1252 bytes.
WINDOWS_ENTITIES = {
    code: character
    for code in range(0x80, 0xA0)
    if (character := bytes([code]).decode("cp1252", "ignore"))
}
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def has_html(text: Column) -> Column:
    """Check whether the text contains < immediately followed by an ASCII letter. Returns false for null text."""
    return F.coalesce(text.rlike("<[A-Za-z]"), F.lit(False))


def strip_html(text: Column) -> Column:
    """Remove tags, comments, scripts and styles, join the remaining text with spaces and decode its entities.

    A < that does not start markup is kept as text, as is an unclosed tag and everything after it. From an unclosed
    comment, script or style onwards, other tags are still removed and the rest is kept.
    Null input returns an empty string. Runs in time linear in the length of the text.
    """

    def strip_tags(segment: Column) -> Column:
        return F.when(
            segment.contains("<"),
            F.array_join(_pieces(segment, _REMAINDER_SEGMENT), " "),
        ).otherwise(segment)

    segments = F.array_remove(
        F.transform(_pieces(F.coalesce(text, F.lit("")), _TEXT_SEGMENT), strip_tags), ""
    )
    return decode_entities(F.array_join(segments, " "))


def decode_entities(text: Column) -> Column:
    """Decode named, decimal and hexadecimal entities that end in a semicolon, each exactly once."""

    def decode_segment(segment: Column, position: Column) -> Column:
        suffix = F.substr(segment, F.instr(segment, ";") + 1)
        decoded = F.coalesce(
            F.concat(_decode_leading_entity(segment), suffix),
            F.concat(F.lit("&"), segment),
        )
        return F.when(position == 0, segment).otherwise(decoded)

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def _pieces(text: Column, pattern: str) -> Column:
    return F.array_remove(F.regexp_extract_all(text, F.lit(pattern)), "")


def _decode_leading_entity(segment: Column) -> Column:
    """Decode the entity at the start of a segment that follows an ampersand, or return null if there is none."""
    name = F.substring_index(segment, ";", 1)
    decimal = F.substr(name, F.lit(2)).try_cast("int")
    hexadecimal = F.conv(
        F.regexp_extract(name, "^#[xX]0*([0-9A-Fa-f]{1,6})$", 1), 16, 10
    ).try_cast("int")
    return (
        F.when(
            segment.rlike("^[A-Za-z][A-Za-z0-9]*;"),
            F.try_element_at(constant(NAMED_ENTITIES, "map<string,string>"), name),
        )
        .when(segment.rlike("^#[0-9]+;"), _decode_code_point(decimal))
        .when(segment.rlike("^#[xX][0-9A-Fa-f]+;"), _decode_code_point(hexadecimal))
    )


def _decode_code_point(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    character = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point), 8, "0"))),
        "UTF-32",
    )
    remapped = F.translate(
        character,
        "".join(map(chr, WINDOWS_ENTITIES)),
        "".join(WINDOWS_ENTITIES.values()),
    )
    return F.when(is_valid, remapped).otherwise(_REPLACEMENT_CHARACTER)
