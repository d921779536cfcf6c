"""Name-based gender classes and their reproducible normalization.

Classification keys a first-name lexicon on the first token of a name. The
result is an *estimate about a name*, not a fact about a person: ambiguous
names get ``andy`` or a ``mostly_*`` class and unknown names ``unknown``.
Normalization then reduces the classes to two values for the published
reports, imputing ``unknown`` with the keyed draw and flagging it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracksmith.functions.draws import keyed_draw
from tracksmith.functions.names import first_token, normal_form
from tracksmith.operators.common import broadcast_if_small

UNKNOWN = "unknown"

# How the classes reduce to two labels; values not listed pass unchanged.
RECODE = {"mostly_female": "female", "mostly_male": "male", "andy": "male"}


def lexicon_table(lexicon: DataFrame, token: str = "token", label: str = "label") -> DataFrame:
    """``(token, label)`` with one row per normalized token.

    Tokens get the name treatment (trim, lower-case, NFC). Identical rows
    count once; a token whose rows disagree on the label maps to ``unknown``.
    """
    normalized = lexicon.select(normal_form(F.col(token)).alias("token"), F.col(label).alias("label"))
    return normalized.groupBy("token").agg(
        F.when(F.min("label") == F.max("label"), F.min("label")).otherwise(F.lit(UNKNOWN)).alias("label")
    )


def classify(df: DataFrame, lexicon: DataFrame, name: str = "artistname", out: str = "label") -> DataFrame:
    """Append ``token`` and ``out`` (the lexicon class of the name's first token).

    The first token is computed per row in Arrow batches; the lexicon is
    broadcast after its size is checked, so classification adds no shuffle.
    Row count and order of columns of ``df`` are kept.
    """
    lex = broadcast_if_small(lexicon_table(lexicon).withColumnRenamed("label", "__label"), bound_by=lexicon)
    with_token = df.withColumn("token", first_token(F.col(name)))
    joined = with_token.join(lex, "token", "left")
    return joined.select(
        *df.columns,
        "token",
        F.when(F.col("token").isNull(), F.lit(UNKNOWN))
        .otherwise(F.coalesce(F.col("__label"), F.lit(UNKNOWN)))
        .alias(out),
    )


def classify_names(artists: DataFrame, lexicon: DataFrame, name: str = "artistname") -> DataFrame:
    """One row per distinct name (NULL is one row) with its token and class."""
    names = artists.select(name).distinct()
    return classify(names, lexicon, name, "label").select(name, "token", "label")


def recode(label: Column, mapping: dict[str, str] = RECODE) -> Column:
    """Exact, case-sensitive recoding; other values, NULL included, pass unchanged."""
    out = None
    for src, dst in mapping.items():
        out = (F.when(label == src, F.lit(dst)) if out is None else out.when(label == src, F.lit(dst)))
    return label if out is None else out.otherwise(label)


def impute(
    label: Column,
    draw: Column,
    missing: str = UNKNOWN,
    threshold: float = 0.3,
    above: str = "male",
    at_or_below: str = "female",
) -> Column:
    """Replace exactly ``missing`` by ``above`` when ``draw > threshold``, else ``at_or_below``."""
    return F.when(
        label == missing, F.when(draw > threshold, F.lit(above)).otherwise(F.lit(at_or_below))
    ).otherwise(label)


def normalize(
    df: DataFrame,
    label: str = "raw_label",
    key: str = "artistid",
    seed: int = 42,
    mapping: dict[str, str] = RECODE,
    threshold: float = 0.3,
) -> DataFrame:
    """Append ``draw``, ``gender`` (normalized label) and ``is_imputed``.

    A single projection: no shuffle, deterministic under any partitioning.
    """
    draw = keyed_draw(F.col(key), seed)
    raw = F.col(label)
    return df.select(
        "*",
        draw.alias("draw"),
        impute(recode(raw, mapping), draw, threshold=threshold).alias("gender"),
        F.coalesce(recode(raw, mapping) == UNKNOWN, F.lit(False)).alias("is_imputed"),
    )


def label_artists(artists: DataFrame, lexicon: DataFrame, out: str = "gender") -> DataFrame:
    """Artist rows unchanged plus their raw lexicon class in ``out``."""
    return classify(artists, lexicon, "artistname", out).drop("token")


def normalized_artists(artists: DataFrame, lexicon: DataFrame, seed: int = 42) -> DataFrame:
    """Artist rows with ``raw_label``, ``draw``, ``gender`` and ``is_imputed``."""
    raw = label_artists(artists, lexicon, "raw_label")
    return normalize(raw, "raw_label", "artistid", seed)
