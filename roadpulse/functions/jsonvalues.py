"""Strict JSON checks and permissive field extraction, with Spark built-ins only.

`from_json` and `try_parse_json` are permissive: they can return partial values for cut-off text and accept text
after the value. Records must come only from text that is one complete JSON value, so the text is parsed as the
first of two array elements. The second is a seal, a hash of the text: it is found in its place only if the text
was exactly one value, and no text can hold its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options for from_json: doubles accept JSON numbers only, never quoted words; strings stand in double quotes.
FROM_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}

SEAL = "seal of the text"
"""Key of the seal beside the fields of a schema; fields can't have this name."""


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def sealed_object(text: Column, schema: T.StructType) -> Column:
    """The text parsed beside its seal, and the seal that it must have; read them with `whole_object`.

    Of a repeated key the last value counts. Select this as a column first: then the text is parsed once.
    """
    pair = F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), _hash(text), F.lit('"}]'))
    elements = T.ArrayType(T.StructType([*schema.fields, T.StructField(SEAL, T.StringType())]))
    return F.struct(F.from_json(pair, elements, FROM_JSON_OPTIONS).alias("pair"), _hash(text).alias("seal"))


def whole_object(sealed: str) -> Column:
    """Struct with the named fields if the text was one whole JSON object (`{}` included), else null."""
    pair = F.col(f"{sealed}.pair")
    whole = (F.size(pair) == 2) & (F.get(pair, F.lit(1))[SEAL] == F.col(f"{sealed}.seal"))
    return F.when(whole, F.get(pair, F.lit(0)))


def whole_variant(text: Column) -> Column:
    """The text as an array that holds its value as a VARIANT; the array is empty if the text isn't one JSON value.

    The array lets callers explode the value instead of filtering on it, which would repeat the parse.
    Repeated keys are valid JSON; variants accept them if `spark.sql.variant.allowDuplicateKeys` is set.
    """
    sealed = F.struct(
        F.try_variant_get(
            F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _hash(text), F.lit('"]'))), "$", "array<variant>"
        ).alias("pair"),
        _hash(text).alias("seal"),
    )
    whole = F.filter(F.array(sealed), lambda s: (F.size(s["pair"]) == 2) & (
        F.try_variant_get(F.get(s["pair"], F.lit(1)), "$", "string") == s["seal"]))
    return F.transform(whole, lambda s: F.get(s["pair"], F.lit(0)))


def parse_fields(text: Column, schema: T.StructType) -> Column:
    """Permissive struct of the named fields (strings keep number text; doubles take numbers only)."""
    return F.from_json(text, schema, FROM_JSON_OPTIONS)
