"""Column expressions. Every function takes and returns ``Column`` objects and
compiles to built-in Spark expressions, so it runs inside whole-stage codegen."""

from quarry.functions.dates import utc_date, utc_month_start
from quarry.functions.fields import (
    contains_literal,
    extract_zip_code,
    field,
    file_name,
    parse_rating,
    split_positional,
    split_strict,
    trim_space,
)
from quarry.functions.scores import positive_probability, score_band
from quarry.functions.text import (
    format_pos_report,
    is_palindrome,
    pos_class,
    tokens_alnum,
    tokens_boundary,
    tokens_letters,
)

__all__ = [
    "contains_literal", "extract_zip_code", "field", "file_name", "parse_rating",
    "split_positional", "split_strict", "trim_space", "positive_probability",
    "score_band", "format_pos_report", "is_palindrome", "pos_class", "tokens_alnum",
    "tokens_boundary", "tokens_letters", "utc_date", "utc_month_start",
]
