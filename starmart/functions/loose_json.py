"""Permissive JSON parsing that nulls only the values that do not match the schema.

`from_json` discards an entire array when one element has the wrong type, and cannot distinguish the
number 1 from the string "1". Parsing through Spark's VARIANT type avoids both problems. As in `convert`,
the functions take and return SQL expression strings.
"""

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. By default, Spark treats the document as malformed."""
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def parse_as(json_expr: str, schema: DataType) -> str:
    """Parse a JSON string into `schema`. Mismatched values and malformed documents become null.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is
    wrapped in an array followed by its MD5 hash, and is accepted only if that hash is the second element.
    The input cannot feasibly contain its own hash.
    """
    pair_expr = f"""try_cast(try_parse_json(concat('[', {json_expr}, ',"', md5({json_expr}), '"]')) AS ARRAY<VARIANT>)"""
    is_fully_parsed = f"try_cast(get(pair, 1) AS STRING) = md5({json_expr})"
    return bind_variable(
        "pair",
        pair_expr,
        f"IF({is_fully_parsed}, try_cast(get(pair, 0) AS {schema.simpleString()}), NULL)",
    )


def bind_variable(name: str, value: str, body: str) -> str:
    """Bind `name` to `value` in the SQL expression `body`, so that `value` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def variant_string_or_null(variant: str) -> str:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )
