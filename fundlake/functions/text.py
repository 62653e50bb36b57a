"""Text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML entities decoded by clean_html, in the order they are applied.
HTML_ENTITIES = [
    ("&nbsp;", " "),
    ("&amp;", "&"),
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&apos;", "'"),
]


def clean_html(c: Column) -> Column:
    """Plain text from an HTML fragment.

    Entities are decoded first (so an encoded tag becomes a real tag and is
    removed too), carriage returns and tabs become spaces, every ``<...>`` is
    removed, runs of spaces collapse to one and the ends are trimmed.  Line
    feeds are kept.
    """
    out = c
    for entity, char in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(char))
    out = F.translate(out, "\r\t", "  ")
    out = F.regexp_replace(out, "<[^>]*>", "")
    out = F.regexp_replace(out, " {2,}", " ")
    return F.trim(out)


def compose_key(cols: Sequence[Column | str], sep: str = "|", null_as: str | None = "") -> Column:
    """Key parts joined by ``sep``; ``null_as=None`` makes any NULL part give NULL."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    if null_as is None:
        out = parts[0].cast("string")
        for p in parts[1:]:
            out = F.concat(out, F.lit(sep), p.cast("string"))
        return out
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit(null_as)) for p in parts])


def mask_account(c: Column, start: int = 4, length: int = 8, mask: str = "#####") -> Column:
    """Replace ``length`` characters from position ``start`` with ``mask``."""
    return F.overlay(c, F.lit(mask), F.lit(start), F.lit(length))


def initial_and_surname(first: Column, last: Column) -> Column:
    """``'J. Smith'`` from a first name and a surname (both trimmed)."""
    return F.concat(F.substring(F.trim(first), 1, 1), F.lit(". "), F.trim(last))


def first_non_blank(*cols: Column) -> Column:
    """The first value that is neither NULL nor blank after trimming (trimmed)."""
    def nb(c: Column) -> Column:
        t = F.trim(c)
        return F.when(t != "", t)
    return F.coalesce(*[nb(c) for c in cols])


def join_selected(cols: Sequence[Column], sep: str = ", ") -> Column:
    """Multi-select answers spread over columns joined into one text, blanks skipped."""
    return F.concat_ws(sep, *[F.when(F.trim(c) != "", F.trim(c)) for c in cols])


def json_field(c: Column, path: str) -> Column:
    """A field of a JSON text by ``$.a.b`` path (NULL when absent or not JSON)."""
    return F.get_json_object(c, path)


def word_tokens(c: Column) -> Column:
    """Lower-case words separated by single spaces and padded with one space on
    each side, so a whole-word test is a plain substring test."""
    words = F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "))
    return F.concat(F.lit(" "), words, F.lit(" "))
