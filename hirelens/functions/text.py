"""Text cleaning expressions for the raw vacancy export.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation instead of a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# White space stripped from both ends of every text field: tab, line feed, vertical tab,
# form feed, carriage return, space, next line (U+0085), no-break space, ogham space mark, the spaces
# U+2000 to U+200A, line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space and the byte-order mark U+FEFF.
EDGE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Largest fee that fits decimal(10,2).
_FEE_MAX = "99999999.99"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Between packed fields, and before a letter that stands for one of these two or for a null.
_FIELD_END, _ESCAPE = "\x1f", "\x1b"


def pack_fields(*cols: str | Column) -> Column:
    """One text that holds several, nulls included; ``unpack_fields`` gives them back exactly.

    A row of one long text takes far less room in a shuffle than one of many short texts. Packed
    texts sort as the fields do one after another, nulls first, except for control characters.
    """
    def escaped(c: str | Column) -> Column:
        plain = F.replace(_col(c), F.lit(_ESCAPE), F.lit(f"{_ESCAPE}e"))
        return F.coalesce(F.replace(plain, F.lit(_FIELD_END), F.lit(f"{_ESCAPE}f")), F.lit(f"{_ESCAPE}n"))

    return F.concat_ws(_FIELD_END, *[escaped(c) for c in cols])


def unpack_fields(packed: str | Column, names: Sequence[str]) -> list[Column]:
    """The fields that ``pack_fields`` put into one text, under ``names``."""
    def plain(at: int) -> Column:
        field = F.nullif(F.split_part(_col(packed), F.lit(_FIELD_END), F.lit(at)), F.lit(f"{_ESCAPE}n"))
        field = F.replace(field, F.lit(f"{_ESCAPE}f"), F.lit(_FIELD_END))
        return F.replace(field, F.lit(f"{_ESCAPE}e"), F.lit(_ESCAPE))

    return [plain(at).alias(name) for at, name in enumerate(names, 1)]


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space and U+FEFF; null stays null.

    ``btrim`` with an explicit character set strips by code point without a regular
    expression, so it stays cheap on every text column of every row.
    """
    return F.btrim(_col(c), F.lit(EDGE_SPACE_CHARS))


def ascii_title_case(c: str | Column) -> Column:
    """Lower-case, then upper-case every ASCII letter not preceded by an ASCII word character.

    ``o'neil-smith & co`` becomes ``O'Neil-Smith & Co``; non-ASCII letters are not word
    characters, so ``peña`` becomes ``PeñA``. The text is split before each word-initial
    ASCII letter and the first character of each piece is mapped through an ASCII-only
    translation, so letters such as ``ö`` keep their case.
    """
    pieces = F.split(F.lower(_col(c)), r"(?<![A-Za-z0-9_])(?=[a-z])")
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.translate(F.substring(p, 1, 1), _LOWER, _UPPER), F.substring(p, 2, 1 << 30)),
        ),
        "",
    )


def parse_fee(c: str | Column) -> Column:
    """Read a fee from free text as decimal(10,2).

    Every character except digits and ``.`` is deleted (so ``$1,900.50 USD`` reads 1900.50
    and a minus sign is lost), the longest leading decimal number is read (``1.2.3`` reads
    1.2) and rounded half up to cents. Blank or unreadable text, and values above
    99,999,999.99, give null. Rounding half up to cents depends only on the third decimal,
    so the number is cut after it before the exact decimal cast.
    """
    digits = F.regexp_replace(_col(c), r"[^0-9.]", "")
    number = F.regexp_extract(digits, r"^(\d+\.?\d{0,3}|\.\d{1,3})", 1)
    value = F.round(F.nullif(number, F.lit("")).try_cast("decimal(38,3)"), 2)
    return F.when(value <= F.lit(_FEE_MAX).cast("decimal(38,2)"), value.cast(DecimalType(10, 2)))


def iso_from_us_date(c: str | Column) -> Column:
    """Rewrite text of exactly ``MM/DD/YYYY`` as ``YYYY-MM-DD``; ``''`` becomes null.

    Other text passes unchanged and is not validated, so ``13/45/2026`` becomes
    ``2026-13-45``.
    """
    s = _col(c)
    return F.nullif(F.regexp_replace(s, r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2"), F.lit(""))


def strict_iso_date(c: str | Column) -> Column:
    """Text of exactly ``YYYY-MM-DD`` naming a real calendar date becomes that date; else null."""
    s = _col(c)
    parsed = F.try_to_date(s, "yyyy-MM-dd")
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == s), parsed)
