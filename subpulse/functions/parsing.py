"""Column expressions that turn harvested text into typed values.

Every function takes and returns a ``Column`` and runs inside whole-stage
code generation; none of them calls Python per row.  Patterns are Java
regular expressions; ``\\A`` and ``\\z`` anchor at the true ends of the text
(``$`` would also match before a final newline).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's notion of whitespace: Unicode White_Space plus U+001C..U+001F.
WS = r"[\s\x{1c}-\x{1f}]"
UWS = r"(?U)" + WS

_COUNT = r"\A([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.0)?\z"
_SIGNED_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
_MON_D_YYYY = r"\A(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_count(c) -> Column:
    """Digits with optional comma groups and an optional trailing ``.0``
    (``48,210`` and ``16394.0``) as a bigint; anything else is NULL."""
    c = _col(c)
    digits = F.regexp_replace(F.regexp_replace(c, r"\.0\z", ""), ",", "")
    return F.when(c.rlike(_COUNT), digits.try_cast("bigint"))


def parse_created(c) -> Column:
    """``Mon D, YYYY`` (English month) or ``YYYY-MM-DD`` as a date, else NULL."""
    c = _col(c)
    return (F.when(c.rlike(_MON_D_YYYY), F.try_to_date(c, "MMM d, yyyy"))
             .when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd")))


def parse_growth_pct(c) -> Column:
    """Percent growth text such as ``+  0.10 %`` as a double: whitespace and
    ``%`` removed, then a signed decimal; else NULL."""
    s = F.regexp_replace(_col(c), UWS + "|%", "")
    return F.when(s.rlike(_SIGNED_DECIMAL), s.try_cast("double"))


def parse_growth_abs(c) -> Column:
    """Absolute growth text such as ``+12,000`` as a bigint: whitespace and
    commas removed, then a signed integer; else NULL."""
    s = F.regexp_replace(_col(c), UWS + "|,", "")
    return F.when(s.rlike(_SIGNED_INTEGER), s.try_cast("bigint"))


def run_date_of(source_file) -> Column:
    """The ``YYYY-MM-DD`` folder of an archived harvest file, as a date."""
    d = F.regexp_extract(_col(source_file), r"(?:\A|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(d, F.lit("")), "yyyy-MM-dd")


def file_class_of(source_file) -> Column:
    """``<lo>-<hi>`` from a file named ``results_<lo>_<hi>.csv``."""
    m = r"results_([0-9]+)_([0-9]+)\.csv\z"
    lo = F.regexp_extract(_col(source_file), m, 1)
    hi = F.regexp_extract(_col(source_file), m, 2)
    return F.when(lo != "", F.concat(lo, F.lit("-"), hi))


def collapse_ws(c) -> Column:
    """Runs of Unicode whitespace become one space; ends are trimmed."""
    s = F.regexp_replace(_col(c), UWS + "+", " ")
    return F.regexp_replace(s, r"\A | \z", "")


def trim_ws(c) -> Column:
    """Trim Unicode whitespace (as Python's ``str.strip``) from both ends."""
    return F.regexp_replace(_col(c), r"(?U)\A" + WS + "+|" + WS + r"+\z", "")
