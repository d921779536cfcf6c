"""Reading fields out of logged JSON responses with variant paths.

Bodies are parsed once with ``try_parse_json`` (NULL for text that is not JSON,
including truncated documents) and navigated with ``try_variant_get``. A path
that does not resolve is NULL instead of an error, so every row gets a value
and a status and one bad document never fails a task.

Entity lookups distinguish two failure classes, as a caller needs to know
whether retrying can help:

* ``missing_key``: the deepest prefix of the path that resolves is a JSON
  object that lacks the next key (redirected entity, no property, no value);
* ``failed``: anything else (not JSON, empty array, array or string where an
  object is needed, a non-string leaf).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Steps from an entity document to the value id of the first claim of a property.
CLAIM_TAIL = ("claims", "{prop}", 0, "mainsnak", "datavalue", "value", "id")


def _is_object(node: Column) -> Column:
    return F.try_variant_get(node, "$", "struct<>").isNotNull()


def _is_string(node: Column) -> Column:
    return F.coalesce(F.schema_of_variant(node) == F.lit("STRING"), F.lit(False))


def _member(node: Column, key: Column) -> Column:
    """The value of ``key`` in an object; the key is looked up as it is, whatever characters it holds."""
    return F.element_at(F.try_variant_get(node, "$", "map<string, variant>"), key)


def _nodes(doc: Column, steps: list) -> list[Column]:
    """``doc`` and the node that each step leads to."""
    nodes, base, path = [doc], doc, "$"
    for step in steps:
        if isinstance(step, Column):
            base, path = _member(nodes[-1], step), "$"
            nodes.append(base)
        else:
            path += f"[{step}]" if isinstance(step, int) else f"['{step}']"
            nodes.append(F.try_variant_get(base, path, "variant"))
    return nodes


def resolve_path(doc: Column, steps: list) -> Column:
    """Struct(value, status) for a path of object keys (str or Column) and indexes (int).

    ``doc`` is a variant. ``value`` is the string at the end of the path.
    """
    nodes = _nodes(doc, steps)
    leaf = nodes[-1]
    value = F.when(_is_string(leaf), F.try_variant_get(leaf, "$", "string"))
    # The deepest resolving prefix is the last node that is not NULL; the path
    # fails as missing_key when that node is an object and the next step is a key.
    missing_key = F.lit(False)
    for k in range(len(steps)):
        if isinstance(steps[k], int):
            continue
        missing_key = missing_key | (
            nodes[k].isNotNull() & nodes[k + 1].isNull() & _is_object(nodes[k])
        )
    status = (
        F.when(value.isNotNull(), F.lit("ok"))
        .when(F.coalesce(missing_key, F.lit(False)), F.lit("missing_key"))
        .otherwise(F.lit("failed"))
    )
    return F.struct(value.alias("value"), status.alias("status"))


def first_claim(body: Column, entity_id: Column, prop: str = "P21", parsed: bool = False) -> Column:
    """Struct(value_id, status, claims) for the first claim of ``prop`` of ``entity_id``.

    ``claims`` is the length of the property's claim list when it is an array.
    ``body`` is JSON text, or an already parsed variant when ``parsed`` is true
    (parse once into a column when several expressions read one document).
    """
    doc = body if parsed else F.try_parse_json(body)
    steps = ["entities", entity_id] + [prop if s == "{prop}" else s for s in CLAIM_TAIL]
    resolved = resolve_path(doc, steps)
    claims = F.size(F.try_variant_get(_member(_nodes(doc, ["entities"])[-1], entity_id), f"$['claims']['{prop}']", "array<variant>"))
    return F.struct(
        resolved["value"].alias("value_id"),
        resolved["status"].alias("status"),
        claims.cast("int").alias("claims"),
    )


def first_search_hit(body: Column, parsed: bool = False) -> Column:
    """Struct(hits, first_id, status) for a search response body.

    ``hits`` is the length of the top-level ``search`` array (NULL when the body
    is not JSON or has no such array); ``first_id`` is the string ``id`` of its
    first element; status is ``ok``, ``empty`` (an empty array) or ``failed``.
    ``body`` may be an already parsed variant (``parsed=True``).
    """
    doc = body if parsed else F.try_parse_json(body)
    hits = F.size(F.try_variant_get(doc, "$.search", "array<variant>"))
    first = F.try_variant_get(doc, "$.search[0].id", "variant")
    first_id = F.when(_is_string(first), F.try_variant_get(first, "$", "string"))
    status = (
        F.when(first_id.isNotNull(), F.lit("ok"))
        .when(hits == 0, F.lit("empty"))
        .otherwise(F.lit("failed"))
    )
    return F.struct(hits.cast("int").alias("hits"), first_id.alias("first_id"), status.alias("status"))
