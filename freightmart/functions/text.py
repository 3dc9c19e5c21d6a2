"""Label cleaning and pipe-packed list helpers.

Two title-casers exist in the warehouse models and both are kept:

* :func:`clean_label` turns ``_`` into a space and capitalises every piece
  between single spaces (``HUB_N02`` -> ``Hub N02``).  Blanks, tabs and empty
  pieces survive, so ``'HUB_E04 '`` stays distinct from ``'HUB_E04'``.
* :func:`title_case` also starts a word after ASCII punctuation, so
  ``1-URGENT`` gives ``1-Urgent``; the apostrophe does not start a word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip()/\s sees it within the Latin-1 range.
WHITESPACE_CLASS = r"\t\n\x0B\f\r \x1c-\x1f\x85\xa0"

# ASCII punctuation that starts a new word in title case: every ASCII
# punctuation character except the apostrophe.
TITLE_DELIMITERS = "".join(c for c in string.punctuation if c != "'")

PIPE = "[|]"


def _regex_class_escape(chars: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in chars)


_TITLE_SPLIT = "(?<=[" + WHITESPACE_CLASS + _regex_class_escape(TITLE_DELIMITERS) + r"\p{javaWhitespace}])"


def clean_label(c: Column | str) -> Column:
    """``_`` to space, then upper-case the first character of every piece
    between single spaces and lower-case the rest.  NULL stays NULL.

    Spark's ``initcap`` splits on the space character only, which is exactly
    this rule, and stays inside whole-stage code generation.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.initcap(F.translate(col, "_", " "))


def title_case(c: Column | str) -> Column:
    """Lower-case everything, then upper-case each character at the start or
    right after whitespace or ASCII punctuation other than the apostrophe.

    The text is split with a zero-width look-behind after every delimiter, so
    each piece starts a word; the first character of each piece is upper-cased
    and the pieces are joined back unchanged otherwise.
    """
    col = F.col(c) if isinstance(c, str) else c
    pieces = F.split(F.lower(col), _TITLE_SPLIT, -1)
    capitalised = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))
    )
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capitalised, ""))


def split_pipes(c: Column | str) -> Column:
    """Split a pipe-packed list at every ``|``; ``''`` gives one empty piece."""
    col = F.col(c) if isinstance(c, str) else c
    return F.split(col, PIPE, -1)


def count_pipe_items(c: Column | str) -> Column:
    """0 for NULL or ``''``; otherwise the number of pieces between ``|``
    separators, empty pieces and repeats included (``'3||5'`` gives 3)."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull() | (col == ""), F.lit(0).cast("bigint"))
        .otherwise(F.size(split_pipes(col)).cast("bigint"))
    )


def strip_whitespace(c: Column | str) -> Column:
    """Strip leading and trailing whitespace (tabs, 0x85 and NBSP included)."""
    col = F.col(c) if isinstance(c, str) else c
    ws = "[" + WHITESPACE_CLASS + "]"
    return F.regexp_replace(col, "^" + ws + "+|" + ws + r"+\z", "")


def clean_label_sql(col: str) -> str:
    """:func:`clean_label` as a Spark SQL expression (for published views)."""
    return f"initcap(translate({col}, '_', ' '))"


def title_case_sql(col: str) -> str:
    """:func:`title_case` as a Spark SQL expression (for published views)."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_join(transform(split(lower({col}), r'{_TITLE_SPLIT}', -1), "
        f"p -> concat(upper(substring(p, 1, 1)), substring(p, 2))), '') END"
    )
