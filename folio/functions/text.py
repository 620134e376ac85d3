"""Text matching that ignores case and accents, as the shop's database collation does.

Folding lower-cases, strips combining accents and reads ``đ`` as ``d``. The
letter map is derived from Unicode decomposition (every Latin letter whose
canonical decomposition starts with a base letter maps to that letter), so no
hand-written table is needed. ``đ`` has no decomposition and is added
explicitly. White space is kept as is.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_map() -> tuple[str, str]:
    src, dst = [], []
    # Latin-1 Supplement, Latin Extended-A/B and Latin Extended Additional
    # (the block holding the Vietnamese letters with two marks).
    for block in (range(0x00C0, 0x0250), range(0x1E00, 0x1F00)):
        for code in block:
            ch = chr(code)
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base.lower())
    # Letters with a stroke have no decomposition; the shop reads them as the plain letter.
    for ch, base in (("đ", "d"), ("Đ", "d")):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, PLAIN = _accent_map()


def fold(col: Column | str) -> Column:
    """Lower-case, strip accents and map đ to d; the key for accent-insensitive equality."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.translate(F.lower(c), ACCENTED, PLAIN)
    # Decomposed input may still carry combining marks; drop them.
    return F.regexp_replace(stripped, r"\p{M}+", "")


def fold_python(text: str | None) -> str | None:
    """The same folding in Python, for parameters known on the driver."""
    if text is None:
        return None
    lowered = text.lower().translate(str.maketrans(ACCENTED, PLAIN))
    return "".join(ch for ch in unicodedata.normalize("NFD", lowered)
                   if not unicodedata.combining(ch)).replace("đ", "d")


def contains_pattern(col: Column | str, query: str) -> Column:
    """True when the folded text contains the folded query.

    ``%`` in the query matches any run of characters and ``_`` any single
    character, as in SQL LIKE; an empty query matches everything.
    """
    q = fold_python(query or "")
    if q == "":
        return F.lit(True)
    escaped = q.replace("\\", "\\\\")
    return fold(col).like(f"%{escaped}%")


def strip_spaces(col: Column | str) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")
