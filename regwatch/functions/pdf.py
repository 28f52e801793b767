"""Text shown on the pages of a PDF, plain or Flate-compressed.

Only what page content needs is read: objects, the page tree and the strings of
text-showing instructions. Compression has no counterpart among Spark's
functions, so each document is read in Python, one at a time.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

import regwatch

MAGIC, END = b"%PDF", b"%%EOF"
# A whole file has its end mark in its last kilobyte.
END_WITHIN = 1024
OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b")
BODY_END = re.compile(rb"\bstream\r?\n|\bendobj\b")
DIRECT_LENGTH = re.compile(rb"/Length\s+(\d+)(?!\s+\d+\s+R)\b")
REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R\b")
SHOW_TEXT = (b"Tj", b"TJ", b"'", b'"')
# The tokens of page content: comments, hex strings, names, brackets, and the rest.
TOKEN = re.compile(rb"%[^\r\n]*|\(|<<|>>|<[0-9A-Fa-f\s]*>|/[^\s()<>\[\]{}/%]*|[\[\]{}]|[^\s()<>\[\]{}/%]+")
STRING_PART = re.compile(rb"\\(?:[0-7]{1,3}|\r\n|.)|[()]|[^\\()]+", re.DOTALL)
NUMBER = re.compile(rb"[-+.\d]+")
ESCAPES = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f", b"\n": b"", b"\r": b"", b"\r\n": b""}


class PdfObject(NamedTuple):
    head: bytes
    stream: bytes | None


def _objects(data: bytes) -> dict[int, PdfObject]:
    """Every numbered object; of a number written twice the later one counts."""
    found, at = {}, 0
    while start := OBJECT.search(data, at):
        end = BODY_END.search(data, start.end())
        if end is None:
            break
        head, stream, at = data[start.end():end.start()], None, end.end()
        if end.group().startswith(b"stream"):
            length = DIRECT_LENGTH.search(head)
            stop = at + int(length.group(1)) if length else at
            stop = data.find(b"endstream", stop)
            stop = len(data) if stop < 0 else stop
            stream, at = data[at:stop], stop
        found[int(start.group(1))] = PdfObject(head, stream)
    for packed in [o for o in found.values() if o.stream is not None and b"/ObjStm" in o.head]:
        body, first = _content(packed), re.search(rb"/First\s+(\d+)", packed.head)
        if first:
            begin = int(first.group(1))
            index = [int(n) for n in re.findall(rb"\d+", body[:begin])]
            starts = [begin + n for n in index[1::2]]
            for number, lo, hi in zip(index[::2], starts, starts[1:] + [len(body)]):
                found.setdefault(number, PdfObject(body[lo:hi], None))
    return found


def _content(obj: PdfObject) -> bytes:
    if b"FlateDecode" not in obj.head:
        return obj.stream
    try:
        return zlib.decompressobj().decompress(obj.stream)
    except zlib.error:
        return b""


def _references(head: bytes, key: bytes) -> list[int]:
    """The objects that an entry names, one or a list of them."""
    entry = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R\b)", head)
    return [int(n) for n in REFERENCE.findall(entry.group(1))] if entry else []


def _page_contents(objects: dict[int, PdfObject]) -> list[bytes]:
    """The content of each page, in page order, or in file order without a page list."""
    catalogs = [o for o in objects.values() if re.search(rb"/Type\s*/Catalog\b", o.head)]
    todo = _references(catalogs[-1].head, b"Pages") if catalogs else []
    pages, seen = [], set()
    while todo:
        number = todo.pop(0)
        if number in objects and number not in seen:
            seen.add(number)
            kids = _references(objects[number].head, b"Kids")
            todo = kids + todo
            if not kids:
                pages.append(objects[number])
    pages = pages or [o for o in objects.values() if re.search(rb"/Type\s*/Page\b", o.head)]
    if not pages:
        plain = [o for o in objects.values() if o.stream is not None and b"/Type" not in o.head]
        return [_content(o) for o in plain]
    contents = []
    for page in pages:
        parts = []
        for number in _references(page.head, b"Contents"):
            named = objects.get(number)
            if named and named.stream is None:  # the entry names a list kept as its own object
                parts += [objects[int(n)] for n in REFERENCE.findall(named.head) if int(n) in objects]
            elif named:
                parts.append(named)
        contents.append(b"\n".join(_content(p) for p in parts if p.stream is not None))
    return contents


def _literal(content: bytes, at: int) -> tuple[bytes, int]:
    """The string that opens before ``at``, unescaped, and where it ends."""
    out, depth = [], 1
    while part := STRING_PART.match(content, at):
        text, at = part.group(), part.end()
        depth += (text == b"(") - (text == b")")
        if depth == 0:
            break
        if text.startswith(b"\\"):
            code = text[1:]
            text = bytes([int(code, 8) & 255]) if code[:1].isdigit() and code[:1] < b"8" else ESCAPES.get(code, code)
        out.append(text)
    return b"".join(out), at


def _shown(content: bytes) -> list[str]:
    """One piece for each text-showing instruction."""
    pieces, strings, at = [], [], 0
    while token := TOKEN.search(content, at):
        text, at = token.group(), token.end()
        if text == b"(":
            string, at = _literal(content, at)
            strings.append(string)
        elif text.startswith(b"<") and text != b"<<":
            digits = re.sub(rb"\s", b"", text[1:-1])
            strings.append(bytes.fromhex((digits + b"0" * (len(digits) % 2)).decode()))
        elif text[:1] not in b"/%[]{}<>" and not NUMBER.fullmatch(text):
            if text in SHOW_TEXT:
                pieces.append(b"".join(strings).decode("cp1252", "replace"))
            elif text == b"ID":  # an inline image's bytes are no instructions
                image_end = re.compile(rb"\sEI\b").search(content, at)
                at = image_end.end() if image_end else len(content)
            strings = []
    return pieces


def read_pdf(data: bytes | None) -> str | None:
    """The text of one PDF, pieces joined by a space.

    None where there is none: no PDF, a scan, or a file cut short before its end mark.
    """
    if not data or not data.startswith(MAGIC) or END not in data[-END_WITHIN:]:
        return None
    pieces = [p.strip() for content in _page_contents(_objects(data)) for p in _shown(content)]
    return " ".join(p for p in pieces if p) or None


def pdf_text(content: Column) -> Column:
    """``read_pdf`` over a column of files."""
    # Ship this package's code inside the task, so workers need no install of it.
    cloudpickle.register_pickle_by_value(regwatch)

    @F.pandas_udf("string")
    def read(files: pd.Series) -> pd.Series:
        return files.map(read_pdf).astype(object).where(lambda s: s.notna(), None)

    return read(content)
