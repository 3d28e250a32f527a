"""Strict JSON decoding as column expressions.

Message bodies arrive as text. Only standard JSON counts as valid: single-quoted
strings, truncated bodies and text after the value are invalid. Spark's variant
parser stops after the first value, so the body is parsed wrapped in brackets:
``[`` body ``, "`` hash of the body ``"]`` must be an array of exactly two elements,
of which the second is that hash. A body that ends early, or holds a second
value, moves or hides it. Of a key that an object repeats, the last value counts; Spark accepts
such objects when the session is prepared by ``config.prepare_session``. Everything stays in JVM-side expressions; no Python
runs per row.

Parsing is the expensive step, so ``with_parsed`` adds the parsed body as a
column in a projection of its own: Catalyst keeps an expensive expression that
is used several times in its own projection instead of inlining it into every
use, so each body is parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON white space around a value.
_JSON_SPACE = " \t\r\n"
# A JSON number literal.
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_INTEGRAL_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _mark(value: Column) -> Column:
    return F.hex(F.xxhash64(value))


def _wrapped(value: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), value, F.lit(',"'), _mark(value), F.lit('"]')))


def _is_single(wrapped: Column, value: Column) -> Column:
    """The wrapped body is one JSON value: its hash comes second and nothing follows."""
    marked = F.try_variant_get(wrapped, "$[1]", "string") == _mark(value)
    return F.coalesce(marked & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.lit(False))


def _opens_object(value: Column) -> Column:
    return F.ltrim(value, F.lit(_JSON_SPACE)).startswith("{")


def parsed_json(value: Column | str) -> Column:
    """The body parsed as a variant when it is one valid JSON value, else null.

    A self-contained expression; inside a DataFrame prefer ``with_parsed``,
    which parses each body once.
    """
    value = _col(value)
    wrapped = _wrapped(value)
    return F.when(_is_single(wrapped, value), F.try_variant_get(wrapped, "$[0]", "variant"))


def with_parsed(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the body parsed once, with its validity: ``_wrapped``, ``_valid`` and ``_object``.

    ``_wrapped`` is the variant array that starts with the body; ``_valid`` is true
    when the body is exactly one valid JSON value; ``_object`` when that value
    is an object. Fields are read with ``object_field``, straight from the array,
    so the parsed body is never copied whole.
    """
    wrapped = df.withColumn("_wrapped", _wrapped(F.col(value)))
    valid = wrapped.withColumn("_valid", _is_single(F.col("_wrapped"), F.col(value)))
    return valid.withColumn("_object", F.col("_valid") & _opens_object(F.col(value)))


def object_field(key: str) -> Column:
    """Field ``key`` of a body parsed by ``with_parsed``: a variant, null unless the body is an object."""
    return F.when(F.col("_object"), F.try_variant_get("_wrapped", f"$[0].{key}", "variant"))


def node_text(node: Column | str, raw: Column | str, key: str) -> Column:
    """A field's variant ``node`` as text.

    A JSON string gives its content with escapes resolved; a JSON number gives
    its literal text as written in ``raw`` (the variant keeps only the value,
    so ``1.50`` would read back as ``1.5``); JSON null or a missing key gives
    null; other values give their JSON text.
    """
    node = _col(node)
    as_text = F.try_variant_get(node, "$", "string")
    kind = F.schema_of_variant(node)
    numeric = kind.isin(*_INTEGRAL_TYPES) | kind.startswith("DECIMAL")
    literal = F.lit(rf'"{key}"[ \t\r\n]*:[ \t\r\n]*({_NUMBER})')
    found = F.regexp_extract_all(_col(raw), literal, F.lit(1))
    # The key may occur in nested objects too, or more than once; then its last place at the top counts.
    at_top = F.regexp_extract_all(_top_level(_col(raw), key), literal, F.lit(1))
    text = F.when(F.size(found) > 1, F.element_at(at_top, -1)).otherwise(F.get(found, F.lit(0)))
    return F.when(numeric, F.coalesce(text, as_text)).otherwise(as_text)


def _top_level(raw: Column, key: str) -> Column:
    """A JSON object without what is nested in it, and of its strings only ``key`` where it is one."""
    bare = F.regexp_replace(F.ltrim(raw, F.lit(_JSON_SPACE)), rf'("{key}"(?=[ \t\r\n]*:))|"(?:[^"\\]|\\.)*"', "$1")
    # Each step takes out the innermost objects and arrays; there are at most as many steps as brackets.
    inner = r"(?<=.)(?:\{[^{}]*\}|\[[^\[\]]*\])"
    return F.aggregate(F.sequence(F.lit(1), F.regexp_count(bare, F.lit(r"[\[{]"))), bare, lambda text, _: F.regexp_replace(text, inner, "0"))


def node_string(node: Column | str) -> Column:
    """A field's variant ``node`` only when it is a JSON string, else null."""
    node = _col(node)
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))
