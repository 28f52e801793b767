"""Plain text from accounts documents, as JVM-side column expressions.

XHTML: comments, the XML declaration, scripts and styles are removed; the
character data between tags forms pieces; each piece has its character
references and named entities decoded and is stripped of white space; empty
pieces are dropped and the rest joined by one space.
"""

from __future__ import annotations

import html.entities

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup whose content never becomes text. One alternation scanned left to
# right, so a script holding "<!--" or a comment holding "<script>" is handled
# by whichever construct opens first.
# A self-closed script or style hides nothing after it.
HIDDEN_MARKUP = (
    r"(?is)<!--.*?-->|<\?xml.*?\?>"
    r"""|<(?:script|style)\b(?:[^>"'/]++|"[^"]*"|'[^']*'|/(?!>))*+/>"""
    r"|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>"
)
# A CDATA section is character data.
CDATA = r"(?s)<!\[CDATA\[(.*?)\]\]>"
# A tag opens with a letter, "/", "!" or "?"; a lone "<" in text is not a tag. A
# quoted attribute value may hold ">"; a tag with an open quote ends at the first one.
TAG = r"""<[A-Za-z/!?](?:[^>"']++|"[^"]*"|'[^']*')*+>|<[A-Za-z/!?][^>]*>"""
# Entity references, other text, and a lone ampersand.
ENTITY_TOKENS = r"(&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z][A-Za-z0-9]*;|&|[^&]+)"
# White space as Python's str.strip sees it: ASCII space and controls, the
# Unicode separators (no-break space included), U+001C-U+001F and U+0085.
WHITE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"
STRIP = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def _entity_map() -> Column:
    """The HTML named character references that end in a semicolon, by first letter.

    Built from the standard library's table of HTML5 references. A map
    literal is searched key by key, so the references are grouped by the
    letter after ``&``: a lookup scans the letters, then one small group.
    """
    groups: dict[str, list[tuple[str, str]]] = {}
    for name, value in html.entities.html5.items():
        if name.endswith(";"):
            groups.setdefault(name[0], []).append((f"&{name}", value))
    by_letter = []
    for letter in sorted(groups):
        pairs = sorted(groups[letter])
        by_letter += [F.lit(letter), F.create_map(*[F.lit(x) for pair in pairs for x in pair])]
    return F.create_map(*by_letter)


def _code_point_text(code: Column) -> Column:
    """The character for a Unicode code point, or U+FFFD when it is not one."""
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    offset = code - 0x10000
    high = F.lpad(F.hex(F.lit(0xD800) + F.shiftright(offset, 10)), 4, "0")
    low = F.lpad(F.hex(F.lit(0xDC00) + offset.bitwiseAND(F.lit(0x3FF))), 4, "0")
    utf16 = F.when(code < 0x10000, F.lpad(F.hex(code), 4, "0")).otherwise(F.concat(high, low))
    return F.when(valid, F.decode(F.unhex(utf16), "UTF-16BE")).otherwise(F.lit("�"))


def decode_entities(piece: Column) -> Column:
    """Replace character references and named entities in a text piece."""
    entities = _entity_map()

    def token_text(t: Column) -> Column:
        n = F.length(t)
        decimal = F.substring(t, F.lit(3), n - 3).try_cast("bigint")
        hexadecimal = F.conv(F.substring(t, F.lit(4), n - 4), 16, 10).try_cast("bigint")
        return (F.when(t.rlike(r"^&#[xX][0-9a-fA-F]+;$"), _code_point_text(F.coalesce(hexadecimal, F.lit(-1))))
                .when(t.rlike(r"^&#[0-9]+;$"), _code_point_text(F.coalesce(decimal, F.lit(-1))))
                .when(t.rlike(r"^&[A-Za-z][A-Za-z0-9]*;$"),
                      F.coalesce(F.element_at(F.element_at(entities, F.substring(t, 2, 1)), t), t))
                .otherwise(t))

    tokens = F.regexp_extract_all(piece, F.lit(ENTITY_TOKENS), 1)
    decoded = F.array_join(F.transform(tokens, token_text), "")
    return F.when(F.instr(piece, "&") > 0, decoded).otherwise(piece)


def strip_white_space(c: Column) -> Column:
    return F.regexp_replace(c, STRIP, "")


def xhtml_text(content: Column) -> Column:
    """Plain text of an XHTML document held as UTF-8 bytes."""
    markup = F.regexp_replace(F.decode(content, "UTF-8"), HIDDEN_MARKUP, "")
    pieces = F.split(F.regexp_replace(markup, CDATA, "$1"), TAG)
    cleaned = F.transform(pieces, lambda p: strip_white_space(decode_entities(p)))
    return F.array_join(F.filter(cleaned, lambda p: p != ""), " ")
