"""Prompt text as column expressions: rendering, cleaning and line splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import UWS, parse_count

# Prompt layout: the header line, the tag of each field in order, the footer
# line and the separator between lines (a newline and eight spaces).
PROMPT_HEADER = "<|start|>Information about subreddit:"
PROMPT_FOOTER = "<|end|>"
PROMPT_TAGS = (
    "short description", "subreddit_name", "subscribers", "created_date", "ranking",
    "growth_day", "growth_week", "growth_month",
    "growth_absolute_day", "growth_absolute_week", "growth_absolute_month",
)
PROMPT_LINE_SEP = "\n        "

# Record columns that fill the tags above, in the same order.
PROMPT_FIELDS = (
    "description", "name", "subscribers", "created", "ranking",
    "growth_pct_day", "growth_pct_week", "growth_pct_month",
    "growth_abs_day", "growth_abs_week", "growth_abs_month",
)
# Fields printed as integers: a trailing ``.0`` is dropped, zero prints None.
INTEGER_FIELDS = ("subscribers", "ranking")

MISSING = "None"


def prompt_value(c: Column, integer: bool) -> Column:
    """Text printed for one field: ``None`` when NULL or empty; integer
    fields print their integer, and ``None`` when zero or not numeric."""
    if integer:
        n = parse_count(c)
        return F.when(n.isNull() | (n == 0), F.lit(MISSING)).otherwise(n.cast("string"))
    return F.when(c.isNull() | (c == ""), F.lit(MISSING)).otherwise(c)


def render_prompt(fields=PROMPT_FIELDS, tags=PROMPT_TAGS, header=PROMPT_HEADER,
                  footer=PROMPT_FOOTER, sep=PROMPT_LINE_SEP,
                  integer_fields=INTEGER_FIELDS) -> Column:
    """The tagged multi-line prompt of a record, built with ``concat_ws``."""
    lines = [F.lit(header)]
    for field, tag in zip(fields, tags):
        value = prompt_value(F.col(field), field in integer_fields)
        lines.append(F.concat(F.lit(f"<|{tag}|>"), value))
    lines.append(F.lit(footer))
    return F.concat_ws(sep, *lines)


_LIST_ENDS = r"\A[\[\]']+|[\[\]']+\z"


def strip_list_wrapper(c) -> Column:
    """Remove the longest runs of ``[``, ``]`` and ``'`` from both ends."""
    return F.regexp_replace(c, _LIST_ENDS, "")


def clean_prompt(c) -> Column:
    """Normalise a stored prompt: strip the list wrapper, turn the two
    characters backslash-n into a space, and collapse runs of two or more
    whitespace characters into one space (single ones and the ends stay)."""
    s = strip_list_wrapper(c)
    s = F.replace(s, F.lit("\\n"), F.lit(" "))
    return F.regexp_replace(s, UWS + "{2,}", " ")


def prompt_lines(c) -> Column:
    """The stored prompt split on the two characters backslash-n, after the
    list wrapper is stripped; empty pieces are kept."""
    return F.split(strip_list_wrapper(c), r"\\n", -1)
