"""Strict JSON parsing without type coercion. Type mismatches and malformed JSON yield null.

``get_json_object`` and ``from_json`` coerce types silently, so these helpers use variants,
which preserve the original JSON type. The ``*_sql`` helpers return SQL expression strings: wide
projections are much faster to build from strings than from ``Column`` objects.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_END_SENTINEL = "foldersift:end-of-text"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, which by default make Spark reject the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_sql(text: str) -> str:
    """Parse ``text`` into a document for :func:`is_json_sql` and :func:`get_sql`.

    Spark's parser ignores anything after the first value. Wrapping the text in an array that
    ends with a sentinel makes trailing content detectable.
    """
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def is_json_sql(document: str) -> str:
    """Check whether the parsed text was exactly one JSON value."""
    return f"(try_variant_get({document}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def get_sql(document: str, path: str, sql_type: str = "variant") -> str:
    """Extract the value at ``path`` (such as ``$.files``) from a parsed document."""
    return f"IF({is_json_sql(document)}, {_unchecked_get_sql(document, path, sql_type)}, NULL)"


def has_type_sql(variant: str, sql_type: str) -> str:
    """Check whether a variant has the given type (``string`` or ``boolean``); false if absent."""
    return f"(schema_of_variant({variant}) <=> '{sql_type.upper()}')"


def is_missing_sql(variant: str) -> str:
    """Check whether a variant is absent or JSON null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def scalar_sql(variant: str, sql_type: str) -> str:
    """Cast a variant to ``string``, ``boolean`` or ``double``; null if its JSON type differs."""
    if sql_type == "double":
        type_matches = f"{type_name_sql(variant)} = 'number'"
    else:
        type_matches = has_type_sql(variant, sql_type)
    return f"IF({type_matches}, try_cast({variant} AS {sql_type}), NULL)"


def integer_sql(variant: str, sql_type: str) -> str:
    """Cast a JSON integer or digit string to ``sql_type``; null on other input or overflow."""
    text = f"CAST({variant} AS string)"
    only_digits = f"btrim({text}, '0123456789') = ''"
    return f"""CASE schema_of_variant({variant})
        WHEN 'BIGINT' THEN try_cast({variant} AS {sql_type})
        WHEN 'STRING' THEN IF({only_digits}, try_cast({text} AS {sql_type}), NULL)
    END"""


def text_sql(variant: str) -> str:
    """Serialize a variant to a JSON string, mapping JSON null to SQL null."""
    return f"IF(is_variant_null({variant}), NULL, to_json({variant}))"


def type_name_sql(variant: str) -> str:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    type_names = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
        'BOO', 'boolean', 'ARR', 'array', 'OBJ', 'object', 'VOI', 'null')"""
    return f"try_element_at({type_names}, left(schema_of_variant({variant}), 3))"


def json_value_sql(text: str, path: str, sql_type: str) -> str:
    """Build the SQL expression for :func:`json_value`."""
    if sql_type in ("string", "boolean", "double"):
        value = scalar_sql(_unchecked_get_sql("document", path), sql_type)
    else:
        value = _unchecked_get_sql("document", path, sql_type)
    validated_value = f"IF({is_json_sql('document')}, {value}, NULL)"
    # Bind the parsed document to a lambda variable so the text is parsed only once per row.
    return f"transform(array({parse_sql(text)}), document -> {validated_value})[0]"


def json_value(column: str, path: str, sql_type: str = "string") -> Column:
    """Extract the value at ``path`` from a JSON string column; null if it is not ``sql_type``."""
    return F.expr(json_value_sql(column, path, sql_type))


def _unchecked_get_sql(document: str, path: str, sql_type: str = "variant") -> str:
    return f"try_variant_get({document}, '$[0]{path.removeprefix('$')}', '{sql_type}')"
