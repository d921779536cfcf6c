"""DataFrame operators over catalogue tables.

Each operator takes DataFrames and returns a DataFrame; none reads paths or
collects rows. Modules group them by concern: ``labels`` (classification and
normalization), ``reports`` (counts and name-join pairs), ``years`` (per-year
views), ``names`` (normal forms, variants, guest credits), ``quality``
(audits of ids and values), ``lookups`` (logged search and entity documents),
``merges`` (upserts of deliveries), ``landing`` (file manifests), ``sketches``
(approximate summaries and samples), ``graph`` (connected components),
``ordering`` (prefix scans over a global order) and ``model`` (name model).
"""
