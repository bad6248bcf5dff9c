"""Vector columns: decoding printed lists, printing, dot products and norms.

All are higher-order SQL functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import WS

_NUM = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_S = "(?U)"
# '[' number (',' number)* ']' with whitespace around brackets, numbers and commas.
# The possessive repeat needs no stack, so a vector may have any width.
VECTOR_TEXT = (_S + r"\A" + WS + r"*\[" + WS + "*" + _NUM
               + "(?:" + WS + "*," + WS + "*" + _NUM + ")*+" + WS + r"*\]" + WS + r"*\z")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_vector_text(c) -> Column:
    """True when the text is a printed list of one or more finite numbers."""
    return _col(c).rlike(VECTOR_TEXT)


def decode_vector(c) -> Column:
    """Printed list of numbers to ``array<double>`` (each the nearest double);
    NULL when the text does not follow the grammar."""
    c = _col(c)
    body = F.regexp_replace(c, _S + r"[\[\]]|" + WS, "")
    parts = F.split(body, ",", -1)
    return F.when(is_vector_text(c), F.transform(parts, lambda x: x.cast("double")))


def encode_vector(c) -> Column:
    """Vector to bracketed text; each number is printed with the shortest
    digits that read back as the same double."""
    return F.concat(F.lit("["), F.array_join(F.transform(_col(c), lambda x: x.cast("string")), ","), F.lit("]"))


def dot(a, b) -> Column:
    """Dot product in double; NULL when the widths differ."""
    a, b = _col(a), _col(b)
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.when(F.size(a) == F.size(b),
                  F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def sum_squares(c) -> Column:
    """Sum of squared components, in double."""
    return F.aggregate(_col(c), F.lit(0.0).cast("double"),
                       lambda acc, x: acc + x.cast("double") * x.cast("double"))


def norm(c) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(sum_squares(c))


def all_finite(c) -> Column:
    """True when no component is NaN or infinite."""
    return F.forall(_col(c), lambda x: ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def cosine(a, b, norm_a, norm_b) -> Column:
    """dot / (|a| |b|), and 0 when either norm is 0."""
    return F.when((norm_a == 0) | (norm_b == 0), F.lit(0.0)).otherwise(dot(a, b) / (norm_a * norm_b))
