"""Request URLs for the entity search and entity document endpoints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Public Wikidata endpoints used by default: name search API and entity documents.
DEFAULT_SEARCH_API = "https://www.wikidata.org/w/api.php"
DEFAULT_DOCS_PREFIX = "https://www.wikidata.org/wiki/Special:EntityData/"

# Fixed query parameters of the name search, in request order.
SEARCH_QUERY = "?action=wbsearchentities&format=json&language=en&search="


def form_encode(text: Column) -> Column:
    """HTML-form encoding of the UTF-8 bytes of ``text``.

    Unreserved characters (A-Z a-z 0-9 - . _ ~) are kept, space becomes ``+`` and
    every other byte is ``%XX`` with upper-case hex. ``url_encode`` (Java's
    URLEncoder) differs only in keeping ``*`` and escaping ``~``, fixed here.
    """
    encoded = F.url_encode(text)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(name: Column, api: str = DEFAULT_SEARCH_API) -> Column:
    return F.concat(F.lit(api + SEARCH_QUERY), form_encode(name))


def entity_doc_url(entity_id: Column, docs: str = DEFAULT_DOCS_PREFIX) -> Column:
    return F.concat(F.lit(docs), entity_id, F.lit(".json"))
