"""Column expressions over parsed JSON (Spark ``VARIANT``).

Bodies are parsed once with ``try_parse_json``; invalid text, NaN literals and
duplicate keys give null.  ``try_variant_get(v, path, 'variant')`` is null when
the key is absent and a JSON-null variant when the key holds ``null``, which is
exactly the "key exists, nulls allowed" test the ingest rules need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Leading type names that schema_of_variant gives for JSON numbers.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"
_INTEGER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def parse(text: Column) -> Column:
    """Text to VARIANT; null for anything that is not exactly one valid JSON value.

    The parser stops after a complete value, so text behind it would go unseen.  The text is therefore
    parsed as the one element of a list inside an object, which must end as it was meant to.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"value":['), text, F.lit('],"end":0}')))

    def alone(v: Column) -> Column:
        complete = ((F.size(F.try_variant_get(v, "$", "map<string,variant>")) == 2) & F.try_variant_get(v, "$.end", "int").isNotNull()
                    & (F.size(F.try_variant_get(v, "$.value", "array<variant>")) == 1))
        return F.when(complete, F.try_variant_get(v, "$.value[0]", "variant"))

    # a lambda's argument is computed once, however often it is used
    return F.transform(F.array(whole), alone)[0]


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the parsed text as a column that later steps read; Spark would copy a plain expression into each use."""
    return df.select("*", F.explode(F.array(parse(F.col(text)))).alias(name))


def path_of(*keys: str) -> str:
    """A variant path selecting nested object keys, quoted so any key text is safe."""
    return "$" + "".join('["' + k.replace("\\", "\\\\").replace('"', '\\"') + '"]' for k in keys)


def get(v: Column, *keys: str, as_type: str = "variant") -> Column:
    """Value at nested ``keys`` cast to ``as_type``; null when absent or not castable."""
    return F.try_variant_get(v, path_of(*keys), as_type)


def has(v: Column, *keys: str) -> Column:
    """True when the nested key exists, whatever its value (JSON null included)."""
    return get(v, *keys).isNotNull()


def kind(v: Column) -> Column:
    """JSON type of a variant: 'object', 'array', 'string', 'number', 'boolean' or 'null'.

    Containers are recognised by casting rather than by their full schema, so a
    large object is not walked to name its type.
    """
    scalar = F.schema_of_variant(v)
    return (F.when(v.isNull(), F.lit(None))
            .when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit("object"))
            .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit("array"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(scalar == "STRING", F.lit("string"))
            .when(scalar == "BOOLEAN", F.lit("boolean"))
            .when(scalar.rlike(_NUMBER_TYPES), F.lit("number"))
            .otherwise(F.lit("other")))


def is_object(v: Column) -> Column:
    return F.coalesce(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def number(v: Column) -> Column:
    """The value as a double when it is a JSON number (not a string or boolean), else null."""
    return F.when(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.try_variant_get(v, "$", "double"))


def integer(v: Column) -> Column:
    """The value as a bigint when it is a JSON integer, else null."""
    return F.when(F.schema_of_variant(v).rlike(_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def text(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def castable(v: Column, as_type: str) -> Column:
    """True when the value is absent-safe castable: JSON null, or casts to ``as_type``."""
    return F.is_variant_null(v) | F.try_variant_get(v, "$", as_type).isNotNull()
