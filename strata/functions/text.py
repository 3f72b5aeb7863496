"""Text expressions for the document lane.

Bytes are decoded and cleaned inside the JVM, those of the documents table in Python. The visible
text of a page is taken by Python, whose patterns read a page several times faster and which knows
HTML's character references.

Python steps on whole files are plain UDFs: these get rows by the hundred. An Arrow batch takes up
to 10,000 rows, which for files is most of a task's input at once, and several copies of it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters Python's str.isspace() accepts (what str.strip() removes), as a
# Java regex class: tab, LF, VT, FF, CR, the four separators 0x1C-0x1F, space,
# NEL, no-break space, Ogham space, U+2000-U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)
# The same characters as a list.
UNICODE_SPACES = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# Elements whose content is code, and those that carry page chrome rather than content.
CODE_ELEMENTS = ("script", "style")
CHROME_ELEMENTS = (*CODE_ELEMENTS, "nav", "header", "footer")
# Any remaining tag: '<', one or more characters other than '>', then '>'.
ANY_TAG = r"<[^>]+>"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, as Python's ``str.strip``."""
    return F.btrim(_c(col), F.lit(UNICODE_SPACES))


def collapse_unicode_space(col: Column | str) -> Column:
    """Replace each run of Unicode whitespace with one space."""
    return F.regexp_replace(_c(col), f"{UNICODE_SPACE_CLASS}+", " ")


def decode_utf8(col: Column | str, normalize_newlines: bool = True) -> Column:
    """Decode bytes as UTF-8, dropping invalid sequences.

    Invalid sequences first become U+FFFD (``make_valid_utf8``), then every U+FFFD is
    removed. With ``normalize_newlines`` CRLF and lone CR become LF, as a text-mode
    file read does.
    """
    raw = F.call_function("make_valid_utf8", _c(col).cast("string"))
    text = F.regexp_replace(raw, "\uFFFD", "")
    if normalize_newlines:
        text = F.regexp_replace(text, "\r\n?", "\n")
    return text


def _unescape_value(v):
    return None if v is None else html.unescape(v)


@F.udf(returnType=T.StringType(), useArrow=False)
def html_unescape(text: str | None) -> str | None:
    """Decode HTML character references (HTML5 named, decimal and hexadecimal)."""
    return _unescape_value(text)


@F.udf(returnType=T.ArrayType(T.StringType()), useArrow=False)
def html_unescape_all(texts: list[str | None] | None) -> list[str | None] | None:
    """``html_unescape`` applied to every element of an array of strings."""
    return None if texts is None else [_unescape_value(v) for v in texts]


def without_elements(col: Column | str, names: tuple[str, ...]) -> Column:
    """Remove elements from the opening tag to the next closing tag of that name (any case,
    any attributes) from text decoded by ``decode_utf8``.

    An opening tag after the last closing one of its name stays. It is marked with U+FFFD,
    which decoded text never holds, so that the pattern does not read on to the end from each."""
    def mark(name: str) -> Callable[[Column], Column]:
        def marked(text: Column) -> Column:
            head = F.length(F.regexp_extract(text, rf"(?is)\A.*</{name}>", 0))
            tail = F.right(text, F.length(text) - head)
            return F.concat(F.left(text, head), F.regexp_replace(tail, f"(?i)<(?={name})", "<\uFFFD"))
        return marked
    text = F.array(_c(col))
    for name in names:
        text = F.transform(text, mark(name))
    return F.replace(F.regexp_replace(text[0], rf"(?is)<({'|'.join(names)}).*?</\1>", ""), F.lit("\uFFFD"), F.lit(""))


def tags_to_space(col: Column | str) -> Column:
    """Replace every tag with a space. No tag ends after the last '>', so the pattern is not
    tried there: a long run of unclosed '<' would each time be read to its end."""
    def replaced(text: Column) -> Column:
        tail = F.substring_index(text, ">", -1)
        head = F.left(text, F.length(text) - F.length(tail))
        return F.concat(F.regexp_replace(head, ANY_TAG, " "), tail)
    return F.transform(F.array(_c(col)), replaced)[0]


CODE_START = re.compile(rf"<({'|'.join(CODE_ELEMENTS)})", re.IGNORECASE | re.ASCII)
CODE_END = {name: re.compile(f"</{name}>", re.IGNORECASE | re.ASCII) for name in CODE_ELEMENTS}


def visible_text(page: str) -> str:
    """The text of a page without scripts, styles and tags, with references decoded, each run of
    white space as one space and both ends stripped."""
    kept, done, start = [], 0, 0
    closed = set(CODE_ELEMENTS)  # those that may still have a closing tag ahead
    while closed and (tag := CODE_START.search(page, start)):
        start, name = tag.end(), tag[1].lower()
        if name in closed and (end := CODE_END[name].search(page, start)):
            kept.append(page[done:tag.start()])
            done = start = end.end()
        else:
            closed.discard(name)
    text = "".join(kept) + page[done:]
    last = text.rfind(">") + 1  # no tag ends later: a run of unclosed '<' there is not tried
    return " ".join(html.unescape(re.sub(ANY_TAG, " ", text[:last]) + text[last:]).split())


@F.udf(returnType=T.StringType(), useArrow=False)
def html_visible_text(text: str | None) -> str | None:
    """``visible_text`` of decoded HTML."""
    return None if text is None else visible_text(text)


def decoded_text(data: bytes, normalize_newlines: bool = True) -> str:
    """``decode_utf8`` for Python steps that take the bytes of a file."""
    text = data.decode("utf-8", "ignore").replace("\uFFFD", "")
    return text.replace("\r\n", "\n").replace("\r", "\n") if normalize_newlines else text


@F.udf(returnType=T.StringType(), useArrow=False)
def document_text(content: bytes | None, pdf: bool | None) -> str | None:
    """The visible text of a web page, or the decoded bytes of a PDF with both ends stripped.

    It takes the bytes themselves, so that Spark runs a Python step on the text, such as
    chunking, in the same process and the text is not sent back and forth in between."""
    if content is None:
        return None
    return decoded_text(content, normalize_newlines=False).strip() if pdf else visible_text(decoded_text(content))


def html_tag_text(col: Column | str) -> Column:
    """Decoded HTML with every tag turned into a space and references decoded;
    script bodies and inner whitespace are kept, only the ends are stripped."""
    return strip_unicode(html_unescape(tags_to_space(col)))


# What matters for strings in a PDF: an escaped byte, '(' and ')' with the operator that shows the
# string. White space and the characters that end an operator are those of the PDF format.
PDF_TOKEN = re.compile(rb"\\.|\(|\)([\0\t\n\f\r ]*Tj(?![^\0\t\n\f\r ()<>\[\]{}/%]))?", re.DOTALL)
PDF_ESCAPE = re.compile(rb"\\([0-7]{1,3}|\r\n|.)", re.DOTALL)
# Escaped letters of control characters; an escaped end of line continues the string.
PDF_ESCAPED = {b"n": b"\n", b"r": b"\r", b"t": b"\t", b"b": b"\b", b"f": b"\f",
               b"\r\n": b"", b"\r": b"", b"\n": b""}


def _unescaped(found: re.Match) -> bytes:
    code = found[1]
    return bytes([int(code, 8) & 255]) if code.isdigit() and code < b"8" else PDF_ESCAPED.get(code, code)


def shown_strings(data: bytes) -> list[bytes]:
    """The strings that a PDF's ``Tj`` operators show, in file order, with escapes resolved.

    One pass over the bytes keeps the open parentheses, so a string ends at the parenthesis
    that balances its first one, and stray parentheses in binary data cost no second look."""
    opened, shown = [], []
    for token in PDF_TOKEN.finditer(data):
        if token[0] == b"(":
            opened.append(token.end())
        elif token[0].startswith(b")") and opened:
            start = opened.pop()
            if token[1] is not None:
                shown.append(PDF_ESCAPE.sub(_unescaped, data[start:token.start()]))
    return shown


@F.udf(returnType=T.BinaryType(), useArrow=False)
def pdf_shown_text(content: bytes | None) -> bytes | None:
    """The bytes of all shown strings of a PDF, joined by line feeds; null if there is none."""
    return b"\n".join(found) if content and (found := shown_strings(bytes(content))) else None
