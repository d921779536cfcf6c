"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation; the only Python code is the Unicode
normal-form helper in :mod:`tracksmith.functions.names`, which is an
Arrow-batched pandas UDF meant to be applied to distinct values.
"""

from tracksmith.functions.text import (
    field_count,
    is_plain_year,
    split_fields,
    split_pieces,
    strip_one_cr,
)
from tracksmith.functions.draws import keyed_draw
from tracksmith.functions.names import (
    GUEST_MARKERS,
    first_token,
    guest_split,
    has_guest_marker,
    main_credit,
    normal_form,
)
from tracksmith.functions.json_paths import (
    first_claim,
    first_search_hit,
)
from tracksmith.functions.urls import entity_doc_url, form_encode, search_url

__all__ = [
    "GUEST_MARKERS",
    "entity_doc_url",
    "field_count",
    "first_claim",
    "first_search_hit",
    "first_token",
    "form_encode",
    "guest_split",
    "has_guest_marker",
    "is_plain_year",
    "keyed_draw",
    "main_credit",
    "normal_form",
    "search_url",
    "split_fields",
    "split_pieces",
    "strip_one_cr",
]
