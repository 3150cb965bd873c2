"""Field-level expressions for delimited text records.

Two caret dialects exist and neither is CSV (no quoting, no header):

* strict: split at every separator and drop *all* empty pieces, so
  ``a^^b^c^`` has the three fields ``a, b, c``;
* positional: split at every separator, drop only *trailing* empty pieces
  and keep leading and inner ones, so ``a^^b^c^`` has ``a, "", b, c``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is a plain decimal number: optional sign, ASCII digits with an
# optional decimal point, optional exponent.  Anything else (``NA``, ``four``,
# full-width digits, an empty field) does not parse.
RATING_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The first run of five consecutive ASCII digits; kept as text so that
# leading zeros survive.
ZIP_PATTERN = r"[0-9]{5}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_strict(line, sep: str = "^") -> Column:
    """Pieces of ``line`` split at every ``sep`` with every empty piece removed."""
    return F.array_remove(F.split(_col(line), re.escape(sep), -1), F.lit(""))


def split_positional(line, sep: str = "^") -> Column:
    """Pieces of ``line`` split at every ``sep``; trailing empty pieces are
    removed, leading and inner ones kept."""
    quoted = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(_col(line), F.lit(sep))
    else:
        stripped = F.regexp_replace(_col(line), f"(?:{quoted})+$", "")
    return F.split(stripped, quoted, -1)


def field(pieces, position: int) -> Column:
    """1-based field of a piece array; NULL when the line is shorter."""
    return F.get(_col(pieces), position - 1)


# ASCII white space: space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\x0b"


def trim_space(text) -> Column:
    """Remove leading and trailing white space (space, tab, CR, LF, FF, VT)."""
    return F.btrim(_col(text), F.lit(WHITE_SPACE))


def parse_rating(text, lenient: bool = True) -> Column:
    """Parse a rating field as a double after trimming white space.

    With ``lenient`` (the default) text that is not a plain decimal number
    gives NULL, so callers can quarantine the row; otherwise the ANSI cast
    fails the job on bad input.
    """
    trimmed = trim_space(text)
    if not lenient:
        return trimmed.cast("double")
    return F.when(trimmed.rlike(RATING_PATTERN), trimmed.try_cast("double"))


def extract_zip_code(address) -> Column:
    """The first five consecutive digits of an address, or NULL."""
    return F.nullif(F.regexp_extract(_col(address), ZIP_PATTERN, 0), F.lit(""))


def contains_literal(column, needle: str) -> Column:
    """Case-sensitive literal substring test (no pattern syntax: the dot in
    ``Matt J.`` is a dot)."""
    return F.contains(_col(column), F.lit(needle))


def plain_path(path) -> Column:
    """A path as its file system names it; file metadata and URLs spell some characters as ``%`` and two digits."""
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))


def file_name(path, strip_suffixes: tuple[str, ...] = ()) -> Column:
    """Last ``/``-segment of a path or URL, optionally without one of the
    given suffixes (for example a codec suffix such as ``.bz2``).  ``?`` and
    ``#`` begin a query or fragment in web addresses, and are ordinary characters in paths."""
    path = _col(path)
    address = F.when(path.rlike("^(?i)(https?|ftp)://"), F.regexp_replace(path, r"[?#].*$", "")).otherwise(path)
    name = F.substring_index(address, "/", -1)
    if strip_suffixes:
        alternatives = "|".join(re.escape(s) for s in strip_suffixes)
        name = F.regexp_replace(name, f"(?:{alternatives})$", "")
    return name
