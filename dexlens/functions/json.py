"""Typed access to JSON text through Spark's VARIANT type.

``from_json`` with a string field silently turns a JSON number into its text,
so a field's JSON type cannot be checked that way.  These helpers parse a
document once with ``try_parse_json`` and test the JSON type of each leaf with
``schema_of_variant`` before extracting it.  Expressions are built as SQL
text, so a wide projection is one call to the JVM rather than hundreds.
"""

from __future__ import annotations

import re


def parse_once(df, text: str, alias: str):
    """Adds the VARIANT of the JSON text column ``text``, parsed exactly once per row.

    The parse is the input of a one-element ``explode``.  Catalyst inlines
    plain projections into later filters (once per reference, and below
    exchanges), which would re-parse every document many times; it does not
    inline a generator's output, so the parse stays where it is written.
    Of a repeated key the last value counts, as for most JSON readers.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.selectExpr("*", f"explode(array(try_parse_json({text}))) AS {alias}")


def with_leaves(df, source: str, paths: dict[str, str], text: str | None = None):
    """Adds, per name, the sub-document ``_j_<name>`` and its JSON type ``_t_<name>``.

    Plain projections: Spark keeps them as separate steps because later
    expressions reference each one several times, so every lookup and
    ``schema_of_variant`` runs once per row.  Filters on values derived from
    them must sit above a ``barrier``.  With the JSON text column ``text``, a
    number's digits as written are added as ``_x_<name>``: the parsed value
    would show 1.0 as 1.  Of a repeated key both take the last value.
    """
    docs = df.selectExpr("*", *[f"try_variant_get({source}, '{p}', 'variant') AS _j_{n}" for n, p in paths.items()])
    typed = docs.selectExpr("*", *[f"schema_of_variant(_j_{n}) AS _t_{n}" for n in paths])
    if not text:
        return typed
    number = "_t_{0} = 'BIGINT' OR startswith(_t_{0}, 'DECIMAL')"
    written = [f"CASE WHEN {number.format(n)} THEN {text_at(text, p)} END AS _x_{n}" for n, p in paths.items()]
    return typed.selectExpr("*", *written)


def text_at(text: str, path: str) -> str:
    """The value at ``path`` (such as ``$.a.b[0]``) as it is written in the JSON text."""
    steps = re.findall(r"\.(\w+)|\[(\d+)\]", path)
    schema, value = "string", None
    for name, _ in reversed(steps):
        schema = f"struct<`{name}`:{schema}>" if name else f"array<{schema}>"
    value = f"from_json({text}, '{schema}')"
    for name, place in steps:
        value = f"{value}.`{name}`" if name else f"get({value}, {place})"
    return value


def object_without(doc: str, text: str, keys: list[str]) -> str:
    """JSON text of the object ``doc`` (parsed from ``text``) without some keys, every value unchanged.

    A parsed number has 38 digits at most.  Texts with more in a row are rare; there, values other than strings are
    copied from the text as they are written.
    """
    dropped = f"array({', '.join(repr(k) for k in keys)})"
    kept = f"map_filter(try_variant_get({doc}, '$', 'map<string,variant>'), (k, v) -> NOT array_contains({dropped}, k))"
    bare = lambda value: f"regexp_extract(to_json(array({value})), '(?s)^.(.*).$', 1)"
    # The last of a repeated key counts, as in the parsed object.
    written = f"element_at(filter(map_entries(from_json({text}, 'map<string,string>')), e -> e.key = k), -1).value"
    entry = f"concat({bare('k')}, ':', CASE WHEN schema_of_variant(v) IN ('STRING', 'VOID') THEN {bare('v')} ELSE {written} END)"
    copied = f"concat('{{', array_join(map_values(transform_values({kept}, (k, v) -> {entry})), ','), '}}')"
    return f"CASE WHEN {text} RLIKE '[0-9]{{39}}' THEN {copied} ELSE to_json({kept}) END"


def barrier(df):
    """The same rows, passed through a one-row generator.

    Catalyst pushes a filter below projections by inlining their
    expressions, once per reference; a generator's output is not inlined,
    so a filter on a derived column (a validity reason, an outcome) is
    evaluated on the computed value instead of recomputing the JSON checks.
    """
    fields = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return df.selectExpr(f"inline(array(named_struct({fields})))")


# SQL text of tests and extractions over the leaves added by ``with_leaves``.
def is_(name: str, *types: str) -> str:
    listed = ", ".join(f"'{t}'" for t in types)
    return f"coalesce(_t_{name} IN ({listed}), false)"


def absent_or_null(name: str) -> str:
    return f"(_j_{name} IS NULL OR coalesce(_t_{name} = 'VOID', false))"


def wrong_type(name: str, *types: str) -> str:
    """A present, non-null value of another JSON type."""
    return f"(NOT {absent_or_null(name)} AND NOT {is_(name, *types)})"


def string_of(name: str) -> str:
    return f"CASE WHEN {is_(name, 'STRING')} THEN try_variant_get(_j_{name}, '$', 'string') END"


def bigint_of(name: str) -> str:
    return f"CASE WHEN {is_(name, 'BIGINT')} THEN try_variant_get(_j_{name}, '$', 'bigint') END"


def boolean_of(name: str) -> str:
    return f"CASE WHEN {is_(name, 'BOOLEAN')} THEN try_variant_get(_j_{name}, '$', 'boolean') END"


def integral_text_of(name: str) -> str:
    """Text of a JSON string, or of a number written as an integer; else null (leaves need their text)."""
    return (
        f"CASE WHEN {is_(name, 'STRING')} THEN try_variant_get(_j_{name}, '$', 'string') "
        f"WHEN _x_{name} RLIKE '^-?[0-9]+$' THEN _x_{name} END"
    )


def array_size_of(name: str) -> str:
    return (
        f"CASE WHEN coalesce(startswith(_t_{name}, 'ARRAY<'), false) "
        f"THEN array_size(try_variant_get(_j_{name}, '$', 'array<variant>')) END"
    )


def object_test(doc: str, key_doc: str) -> str:
    """True when ``doc`` is a JSON object; ``key_doc`` is one of its expected keys,
    whose presence proves it cheaply, so the full type test runs only for rare rows."""
    return f"({doc} IS NOT NULL AND ({key_doc} IS NOT NULL OR coalesce(startswith(schema_of_variant({doc}), 'OBJECT<'), false)))"
