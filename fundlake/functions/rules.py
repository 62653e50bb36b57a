"""Rule-table expressions: ordered classification, banding and recoding.

Rules are data (lists of conditions and labels) turned into one ``CASE WHEN``
expression, which stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def classify(rules: Sequence[tuple[Column, object]], default: object = None,
             wins: str = "first") -> Column:
    """Value of the first (or, with ``wins='last'``, the last) matching rule."""
    ordered = list(rules) if wins == "first" else list(reversed(rules))
    if not ordered:
        return F.lit(default)
    expr = F.when(ordered[0][0], F.lit(ordered[0][1]))
    for cond, value in ordered[1:]:
        expr = expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def band(value: Column, limits: Sequence[tuple[object, str]], top: str,
         null_label: str | None = None, inclusive: bool = False) -> Column:
    """Label of the first limit that ``value`` is below (or at, if ``inclusive``).

    ``limits`` is ascending ``[(limit, label), ...]``; values beyond the last
    limit get ``top``; NULL gets ``null_label``.
    """
    expr = F.when(value.isNull(), F.lit(null_label))
    for limit, label in limits:
        expr = expr.when(value <= F.lit(limit) if inclusive else value < F.lit(limit), F.lit(label))
    return expr.otherwise(F.lit(top))


def recode(value: Column, mapping: Mapping[object, object], on_miss: str = "null",
           default: object = None) -> Column:
    """Look a code up in a literal map.

    ``on_miss``: ``'null'`` gives NULL, ``'key'`` keeps the code, ``'default'``
    gives ``default``.
    """
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    hit = F.try_element_at(F.create_map(*pairs), value)
    if on_miss == "key":
        return F.coalesce(hit, value.cast("string"))
    if on_miss == "default":
        return F.coalesce(hit, F.lit(default))
    return hit


def contains_any(text: Column, needles: Sequence[str]) -> Column:
    """True when ``text`` contains any of the substrings (case-sensitive)."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | text.contains(n)
    return cond
