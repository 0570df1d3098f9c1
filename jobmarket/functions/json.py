"""Strict JSON tests as native expressions.

``try_parse_json`` rejects invalid text and duplicate keys but ignores text after the first
value. Wrapping the text once in ``[...]`` and once in ``{"k": ...}`` closes that gap: junk
after a complete value can follow the value inside an array only if it starts with ``]`` or
``,``, and inside an object only if it starts with ``}`` or ``,``; both wrappers parse only
when nothing but white space follows, or when the text is a comma-separated list, which the
one-element test of the array form rejects.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


@contextmanager
def duplicate_keys_allowed(spark: SparkSession):
    """Within the block, JSON parsed into variants keeps the last of repeated keys instead
    of failing, as JSON readers commonly do. The choice is fixed into each DataFrame built
    inside the block; the session's own setting is restored afterwards."""
    previous = spark.conf.get(DUPLICATE_KEYS_CONF, None)
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(DUPLICATE_KEYS_CONF)
        else:
            spark.conf.set(DUPLICATE_KEYS_CONF, previous)


# Characters JSON treats as white space around a value.
JSON_SPACE = "[ \\t\\n\\r]"


def strip_json_space(text: Column) -> Column:
    return F.regexp_replace(text, f"^{JSON_SPACE}+|{JSON_SPACE}+$", "")


def strip_bom(text: Column) -> Column:
    """Remove one leading byte-order mark."""
    return F.regexp_replace(text, "^﻿", "")


def variant_type(v: Column) -> Column:
    """Type name of a variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID, ..."""
    return F.schema_of_variant(v)


def single_object(text: Column) -> Column:
    """The parsed variant when ``text`` is exactly one JSON object with nothing after it;
    NULL otherwise. Repeated keys make the parse fail unless the DataFrame is built under
    ``duplicate_keys_allowed``."""
    v = F.try_parse_json(text)
    as_list = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_field = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    ok = (
        variant_type(v).startswith("OBJECT")
        & as_list.isNotNull()
        & F.try_variant_get(as_list, "$[1]", "variant").isNull()
        & as_field.isNotNull()
    )
    return F.when(ok, v)


def top_level_keys(text: Column) -> Column:
    """The top-level keys of a JSON object text, repeats included."""
    return F.json_object_keys(text)
