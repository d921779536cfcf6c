"""Artist-name normal forms, first-name tokens and guest credits.

Names are compared in three strengths across the library:

* exact strings (the published reports; case, spaces and Unicode form matter),
* the *normal form*: trimmed of white space, Unicode lower-cased, then NFC,
* the *first token*: the normal-form treatment applied to the text before the
  first space of the trimmed name, which is what a first-name lexicon keys on.

Spark has no Unicode normalization function, so the normal form is an
Arrow-batched pandas UDF. Callers apply it to *distinct* names and join the
result back, so Python work scales with the vocabulary, not the row count.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Case-sensitive markers that introduce a guest in a credited artist name.
GUEST_MARKERS = (" feat. ", " ft. ", " Featuring ")


def _nfc_lower(s: pd.Series) -> pd.Series:
    return s.str.lower().str.normalize("NFC")


@pandas_udf(StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """Trim white space, Unicode lower-case, NFC. NULL stays NULL."""
    return _nfc_lower(names.str.strip())


@pandas_udf(StringType())
def first_token(names: pd.Series) -> pd.Series:
    """Lower-cased NFC text before the first space of the trimmed name.

    NULL for a NULL name and for a name that is blank after trimming.
    """
    trimmed = names.str.strip()
    token = _nfc_lower(trimmed.str.split(" ", n=1).str[0])
    return token.where(trimmed.fillna("") != "", None)


def _first_marker(name: Column) -> Column:
    """Struct(pos, len) of the earliest guest marker in ``name``, NULL if none."""
    candidates = []
    for marker in GUEST_MARKERS:
        pos = F.instr(name, marker)
        candidates.append(
            F.when(pos > 0, F.struct(pos.alias("pos"), F.lit(len(marker)).alias("len")))
        )
    return F.least(*candidates)


def has_guest_marker(name: Column) -> Column:
    """True when the name holds any guest marker; NULL names give false."""
    return F.coalesce(_first_marker(name).isNotNull(), F.lit(False))


def guest_split(name: Column) -> Column:
    """Struct(main, guest) split at the earliest marker, untrimmed; NULL without one."""
    m = _first_marker(name)
    return F.when(
        m.isNotNull(),
        F.struct(
            F.substring(name, F.lit(1), m["pos"] - 1).alias("main"),
            F.substring(name, m["pos"] + m["len"], F.lit(1 << 30)).alias("guest"),
        ),
    )


def main_credit(name: Column) -> Column:
    """The name with everything from the earliest guest marker removed."""
    m = _first_marker(name)
    return F.when(m.isNotNull(), F.substring(name, F.lit(1), m["pos"] - 1)).otherwise(name)
