"""Reusable DuckDB SQL fragments for the reference queries of the plans.

The plans' ``*_SQL`` constants state, in plain SQL over the catalogue tables
registered as views, what each job returns. Tests run them in DuckDB and
compare with the Spark result. They are specifications, not execution paths.
"""

# Unicode lower-case with the final-sigma rule (a capital sigma ending a word becomes ς).
ULOWER = "regexp_replace(lower({x}), '(\\pL)σ(\\PL|$)', '\\1ς\\2', 'g')"

# Lexicon: tokens trimmed, lower-cased and NFC; a token with disagreeing labels is 'unknown'.
LEXICON_CTE = """
lex AS (
  SELECT nfc_normalize(""" + ULOWER.format(x="trim(token)") + """) AS token,
         CASE WHEN min(label) = max(label) THEN min(label) ELSE 'unknown' END AS label
  FROM name_lexicon GROUP BY 1
)"""

# First-name token of an artist name: NULL for NULL or blank names.
TOKEN_EXPR = """CASE WHEN {name} IS NULL OR trim({name}) = '' THEN NULL
            ELSE nfc_normalize(""" + ULOWER.format(x="split_part(trim({name}), ' ', 1)") + """) END"""

# Keyed draw: first 8 hex digits of md5(seed || ':' || key) over 2^32.
DRAW_EXPR = "CAST(('0x' || substr(md5('{seed}:' || {key}), 1, 8)) AS BIGINT) / 4294967296.0"

# Artist rows with raw label, draw, normalized gender and imputation flag (seed 42).
def labelled_artists_cte(source: str = "unique_artists") -> str:
    """CTEs ``lex, tok, raw, labelled`` over the artist rows of ``source``."""
    return LEXICON_CTE + """,
tok AS (
  SELECT a.*, """ + TOKEN_EXPR.format(name="a.artistname") + """ AS token FROM """ + source + """ a
),
raw AS (
  SELECT t.*, CASE WHEN t.token IS NULL THEN 'unknown' ELSE coalesce(l.label, 'unknown') END AS raw_label
  FROM tok t LEFT JOIN lex l ON t.token = l.token
),
labelled AS (
  SELECT artistid, artistmbid, trackid, artistname, raw_label,
         """ + DRAW_EXPR.format(seed=42, key="artistid") + """ AS draw,
         CASE WHEN raw_label = 'mostly_female' THEN 'female'
              WHEN raw_label IN ('mostly_male', 'andy') THEN 'male'
              WHEN raw_label = 'unknown' THEN
                CASE WHEN """ + DRAW_EXPR.format(seed=42, key="artistid") + """ > 0.3 THEN 'male' ELSE 'female' END
              ELSE raw_label END AS gender,
         coalesce(raw_label = 'unknown', false) AS is_imputed
  FROM raw
)"""


LABELLED_ARTISTS_CTE = labelled_artists_cte("unique_artists")

# Delivered lines split by the catalogue rule: one trailing CR removed, cut at '<SEP>'.
SPLIT_LINES_CTE = """
split AS (
  SELECT line_id, file_name, received_at,
         string_split(CASE WHEN suffix(value, chr(13)) THEN substr(value, 1, length(value) - 1) ELSE value END,
                      '<SEP>') AS parts
  FROM delivery_lines
)"""

# The three published reports over ``labelled`` artists and a dated-track relation.
REPORTS_SELECT = """
SELECT 'gender_count' AS report, gender, CAST(NULL AS VARCHAR) AS songyear, count(*) AS count
FROM labelled GROUP BY gender
UNION ALL
SELECT 'gender_yearly', l.gender, t.songyear, count(*)
FROM labelled l JOIN {dated} t ON l.artistname = t.artistname GROUP BY l.gender, t.songyear
UNION ALL
SELECT 'yearly_track_count_sorted', NULL, songyear, count(*) FROM {dated} GROUP BY songyear
"""

# Normal form of a name (trim, lower-case, NFC).
NORM_EXPR = "nfc_normalize(" + ULOWER.format(x="trim({x})") + ")"

# A songyear that is exactly four ASCII digits.
PLAIN_YEAR = "regexp_full_match({x}, '[0-9]{{4}}')"
