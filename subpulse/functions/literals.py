"""Decoding printed Python lists of strings (``['a', "it's"]``).

Used inside an Arrow UDF: the escapes ``\\x``, ``\\u`` and ``\\U`` have no
SQL equivalent.
"""

from __future__ import annotations

import re

_LITERAL = r"""'(?:[^'\\\n\r]|\\[^\n\r])*'|"(?:[^"\\\n\r]|\\[^\n\r])*\""""
_WS = r"[ \t\n\r\f\v]*"
_LIST = re.compile(r"\A" + _WS + r"\[" + _WS + "(?:(?:" + _LITERAL + ")(?:" + _WS + "," + _WS
                   + "(?:" + _LITERAL + "))*)?" + _WS + r"\]" + _WS + r"\Z")
_ITEM = re.compile(_LITERAL)
# Escapes understood inside a literal, and the characters they stand for.
_SIMPLE_ESCAPES = {"\\": "\\", "'": "'", '"': '"', "n": "\n", "r": "\r", "t": "\t"}
_HEX_LENGTH = {"x": 2, "u": 4, "U": 8}
_HEX = re.compile(r"\A[0-9a-fA-F]+\Z")


def _unescape(body: str) -> str | None:
    out = []
    i, n = 0, len(body)
    while i < n:
        ch = body[i]
        if ch != "\\":
            out.append(ch)
            i += 1
            continue
        if i + 1 >= n:
            return None
        e = body[i + 1]
        if e in _SIMPLE_ESCAPES:
            out.append(_SIMPLE_ESCAPES[e])
            i += 2
        elif e in _HEX_LENGTH:
            width = _HEX_LENGTH[e]
            digits = body[i + 2:i + 2 + width]
            if len(digits) != width or not _HEX.match(digits):
                return None
            code = int(digits, 16)
            if code > 0x10FFFF or 0xD800 <= code <= 0xDFFF:  # no such character
                return None
            out.append(chr(code))
            i += 2 + width
        else:
            return None
    return "".join(out)


def decode_string_list(text: str | None) -> list[str] | None:
    """The strings of a printed list literal, or ``None`` when it is not one."""
    if text is None or not _LIST.match(text):
        return None
    items = []
    for m in _ITEM.finditer(text[text.index("["):]):
        s = _unescape(m.group(0)[1:-1])
        if s is None:
            return None
        items.append(s)
    return items
