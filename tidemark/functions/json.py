"""JSON validity and field access on text columns, inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Let the JSON parser accept repeated object keys (the last one wins)."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def is_json(text: Column) -> Column:
    """True when the whole text, apart from surrounding white space, is one standard JSON value.

    ``try_parse_json`` rejects malformed input but tolerates trailing text after a value. The
    text is therefore also wrapped as ``[text]`` and as ``[text,0]``, which must have exactly one
    and two elements: trailing text that closes the first list itself fails the other.  Needs
    :func:`allow_duplicate_keys` for bodies with repeated keys.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.coalesce(F.try_parse_json(text).isNotNull() & (alone == 1) & (followed == 2),
                      F.lit(False))


def top_level_text(text: Column, field: str) -> Column:
    """Top-level ``field`` of a JSON object as text: strings without quotes, numbers as
    digits; null when absent, JSON null, or the value is not an object."""
    v = F.try_parse_json(text)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_object, F.variant_get(v, f"$.{field}", "string"))
