"""Dense-vector arithmetic on ``array<double>`` columns.

When the vector length ``k`` is known the expressions are unrolled over ``v[0] .. v[k-1]``; such
projections stay inside whole-stage code generation, unlike higher-order array functions. The
unrolled forms are written as SQL text and parsed once by Spark (one call instead of thousands of
small column operations). When ``k`` is unknown the higher-order forms (``zip_with``,
``aggregate``) are used. Both forms sum in position order, so they give identical doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def num(x: float) -> str:
    """A double literal in SQL text (exact round trip of the Python float)."""
    return f"({float(x)!r}D)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dot_sql(a: str, b_elem, k: int) -> str:
    """SQL text of sum_d a[d] * b_elem(d) in position order; ``b_elem`` maps d to SQL text."""
    terms = [f"({q(a)}[{d}] * {b_elem(d)})" for d in range(k)]
    text = terms[0]
    for t in terms[1:]:
        text = f"({text} + {t})"
    return text


def dot(a, b, k: int | None = None) -> Column:
    if k is None or not (isinstance(a, str) and isinstance(b, str)):
        a, b = _c(a), _c(b)
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.expr(dot_sql(a, lambda d: f"{q(b)}[{d}]", k))


def sq_norm_sql(a: str, k: int) -> str:
    return dot_sql(a, lambda d: f"{q(a)}[{d}]", k)


def sq_norm(a, k: int | None = None) -> Column:
    if k is None or not isinstance(a, str):
        a = _c(a)
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x)
    return F.expr(sq_norm_sql(a, k))


def array_sql(elem, k: int) -> str:
    """SQL text of array(elem(0), ..., elem(k-1))."""
    return "array(" + ", ".join(elem(d) for d in range(k)) + ")"


def vec_add(a, b, k: int | None = None) -> Column:
    if k is None or not (isinstance(a, str) and isinstance(b, str)):
        a, b = _c(a), _c(b)
        return F.zip_with(a, b, lambda x, y: x + y)
    return F.expr(array_sql(lambda d: f"({q(a)}[{d}] + {q(b)}[{d}])", k))


def vec_sub(a, b, k: int | None = None) -> Column:
    if k is None or not (isinstance(a, str) and isinstance(b, str)):
        a, b = _c(a), _c(b)
        return F.zip_with(a, b, lambda x, y: x - y)
    return F.expr(array_sql(lambda d: f"({q(a)}[{d}] - {q(b)}[{d}])", k))


def has_length(v, k: int) -> Column:
    v = _c(v)
    return v.isNotNull() & (F.size(v) == F.lit(k))


def has_no_nan(v) -> Column:
    """True when no element is NaN (null for a null array)."""
    v = _c(v)
    return ~F.exists(v, lambda x: F.isnan(x))
