"""Reading dimensions and measures from JSON records by path.

Paths are JSONPath expressions. Spark's ``get_json_object`` evaluates the
member and index forms (``$.a.b``, ``$['a.b']``, ``$.a[0]``); the forms it
cannot evaluate (filters, slices, deep scans, wildcards, negative indexes and
functions) are rejected up front by :func:`is_supported_path` so a job never
silently reads nulls.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measure: optional sign, then digits only (no blanks, no fraction or exponent).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# The next number of a JSON text, after strings and anything else that is no number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Numbers that are read back in another form than they were written in.
_REWRITTEN_NUMBER = r"[0-9][.eE]|-0"

_UNSUPPORTED = (
    re.compile(r"\[\s*\?"),          # filter  [?(...)]
    re.compile(r"\.\."),              # deep scan
    re.compile(r"\*"),                # wildcard
    re.compile(r"\[\s*-?\d*\s*:"),   # slice  [a:b]
    re.compile(r"\[\s*-\d"),          # negative index
    re.compile(r"\.[^.\[\]'\"]*\("),  # function call  .length(), .concat($.a, $.b)
    re.compile(r"\[\s*\d+\s*,"),      # index union  [0,1]
)


def normalize_path(path: str) -> str:
    """A path lacking ``$`` is read as ``$.`` plus it; the empty path stays empty."""
    p = path.strip() if path is not None else ""
    if p == "" or p.startswith("$"):
        return p
    return "$." + p


def is_supported_path(path: str) -> bool:
    """True for the member/index JSONPath forms that Spark evaluates exactly."""
    p = normalize_path(path)
    if p == "":
        return True
    if not p.startswith("$"):
        return False
    if p in ("$",):
        return False
    if any(rx.search(p) for rx in _UNSUPPORTED):
        return False
    # Remaining structure: $ followed by .name or ['name'] or [digits] segments.
    seg = r"(\.[^.\[\]'\"]+|\[\s*'[^']*'\s*\]|\[\s*\"[^\"]*\"\s*\]|\[\s*\d+\s*\])"
    return re.fullmatch(r"\$" + seg + "+", p) is not None


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_object_text(doc: Column | str) -> Column:
    """The document if it is a complete JSON object, else null.

    The text must stand as the only element of an array, and as the first of two:
    truncated text and text after the object break one of these. Arrays, scalars and
    junk give null too.
    """
    doc = _col(doc)
    alone = F.json_array_length(F.concat(F.lit("["), doc, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), doc, F.lit(",0]"))) == 2
    return F.when(doc.rlike(r"^[ \t\r\n]*\{") & alone & first, doc)


def numbers_as_text(doc: Column) -> Column:
    """The JSON document with its numbers as strings, so that paths give them as written: 2.50, not 2.5."""
    return F.when(doc.rlike(_REWRITTEN_NUMBER), F.regexp_replace(doc, _NEXT_NUMBER, '$1"$2"')).otherwise(doc)


def json_path_text(doc: Column | str, path: str) -> Column:
    """Text of the value at ``path``: a string's content, or a number's literal.

    Null when the document is not a JSON object, the key is missing, or the
    value is JSON null.
    """
    return F.get_json_object(json_object_text(doc), normalize_path(path))


def strict_long(text: Column) -> Column:
    """Parse text strictly as a 64-bit integer: sign and digits only, in range; else null."""
    # Text of another form is extracted as '', which casts to null; ``text`` is worked out only once.
    return F.regexp_extract(text, INTEGER_TEXT, 0).try_cast("bigint")
