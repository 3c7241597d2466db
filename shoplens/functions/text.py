"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: ColumnOrName) -> Column:
    """Leading and trailing spaces removed, then lower-cased; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def blank_to_null(c: ColumnOrName) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed != F.lit(""), trimmed)


def title_case(c: ColumnOrName) -> Column:
    """Upper-case every letter that starts the text or follows a character that is
    neither a letter nor a digit; lower-case every other letter (all Unicode).

    Spark's ``initcap`` only starts words after spaces, so the text is split after
    every non-alphanumeric character and each piece gets its first character
    upper-cased and the rest lower-cased.
    """
    pieces = F.split(_col(c), r"(?<=[^\p{L}\p{N}])")
    fixed = F.transform(
        pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(fixed, ""))
