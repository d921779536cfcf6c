"""Splitting delimited record lines into positional fields.

Catalogue files hold one record per line with fields separated by a literal
delimiter (``<SEP>`` by default) and no quoting. A line is cut at every
occurrence of the delimiter; field ``i`` is the ``i``-th piece or NULL when the
line has fewer pieces, extra pieces are dropped and nothing is trimmed. A blank
line therefore gives ``''`` followed by NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEP = "<SEP>"


def _regex_literal(sep: str) -> str:
    """Java regex matching ``sep`` literally (the same quoting as Pattern.quote)."""
    if "\\E" not in sep:
        return "\\Q" + sep + "\\E"
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_one_cr(value: Column) -> Column:
    """Remove exactly one trailing carriage return, left over from CRLF files."""
    return F.when(
        value.endswith("\r"), F.substring(value, F.lit(1), F.char_length(value) - 1)
    ).otherwise(value)


def split_pieces(value: Column, sep: str = DEFAULT_SEP, strip_cr: bool = True) -> Column:
    """All pieces of a line, trailing empty pieces kept."""
    line = strip_one_cr(value) if strip_cr else value
    return F.split(line, _regex_literal(sep), -1)


def split_fields(
    value: Column, names: list[str], sep: str = DEFAULT_SEP, strip_cr: bool = True
) -> list[Column]:
    """One column per name: the piece at that position, NULL when absent."""
    pieces = split_pieces(value, sep, strip_cr)
    return [F.get(pieces, i).alias(name) for i, name in enumerate(names)]


def field_count(value: Column, sep: str = DEFAULT_SEP, strip_cr: bool = True) -> Column:
    """Number of pieces in a line; a blank line has one."""
    return F.size(split_pieces(value, sep, strip_cr))


def is_plain_year(year: Column) -> Column:
    """True when the string is exactly four ASCII digits."""
    return F.coalesce(year.rlike(r"\A[0-9]{4}\z"), F.lit(False))
