"""Strict parsing of JSON request bodies.

The task handler parses bodies with JavaScript's ``JSON.parse``: exactly one
JSON value with optional surrounding white space, duplicate object keys
allowed (the last wins), trailing text rejected, and no NaN or Infinity.
Spark's JSON readers are lenient in ways that change the outcome
(``from_json`` turns numbers into strings; ``try_parse_json`` rejects
duplicate keys and ignores trailing text), so bodies are checked in an
Arrow-batched pandas UDF with Python's standard JSON parser, configured to
the same rules. Only the three small output fields come back to the JVM.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_SCHEMA = T.StructType([
    T.StructField("body_kind", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("completed", T.BooleanType()),
])

_KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null",
          int: "number", float: "number"}


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


# Numbers are never used, so whole ones of any length are read as floats.
_DECODER = json.JSONDecoder(parse_constant=_reject_constant, parse_int=float)


def _clean_text(s: str) -> str:
    # Lone UTF-16 surrogates cannot be stored as UTF-8 text.
    return s.encode("utf-8", "replace").decode("utf-8") if any(0xD800 <= ord(c) <= 0xDFFF for c in s) else s


def classify_body(body: str | None) -> tuple[str, str | None, bool | None]:
    """Kind of a body and its well-typed task fields."""
    if body is None or body == "":
        return "empty", None, None
    try:
        value = _DECODER.decode(body)
    except (ValueError, RecursionError):
        return "invalid", None, None
    kind = _KINDS.get(type(value), "number")
    if kind != "object":
        return kind, None, None
    desc = value.get("taskDescription")
    done = value.get("completed")
    return (kind, _clean_text(desc) if isinstance(desc, str) else None,
            done if isinstance(done, bool) else None)


def _parse(bodies: pd.Series) -> pd.DataFrame:
    rows = [classify_body(None if b is None or (isinstance(b, float) and pd.isna(b)) else b) for b in bodies]
    return pd.DataFrame(rows, columns=["body_kind", "description", "completed"]).astype(
        {"completed": "object"})


# Marked non-deterministic so that filters on its output never copy the parse below a projection.
_parse_bodies = F.pandas_udf(_parse, BODY_SCHEMA).asNondeterministic()


def parse_body(body: Column | str) -> Column:
    """A struct ``(body_kind, description, completed)`` for a JSON body column."""
    c = F.col(body) if isinstance(body, str) else body
    return _parse_bodies(c)
