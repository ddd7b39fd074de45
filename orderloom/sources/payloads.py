"""Strict parsing of JSON payloads against a declared schema of string leaf fields.

A payload is valid if it is exactly one strict JSON object. Parsing a valid payload never fails:
the last duplicate key wins, undeclared fields are ignored, and fields nested under a parent of
the wrong type are null. Numbers are returned as their original text.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

TEXT = StringType()

# Matches the contents of a JSON string, excluding the enclosing quotes.
STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Included in the keys and markers injected into a payload so that producers cannot forge them.
_NONCE = f"n{secrets.token_hex(8)}"

_UNLIMITED_JSON_OPTIONS = ", ".join(
    f"'{limit}', '{2**31 - 1}'"
    for limit in ("maxNestingDepth", "maxNumLen", "maxStringLen")
)
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'error_{_NONCE}',
    {_UNLIMITED_JSON_OPTIONS})"""

# Spark parses unquoted decimals as doubles. This matches at least those that would not round-trip:
# numbers with an exponent, a trailing zero, many digits or three leading zeros.
_LOSSY_NUMBER_PATTERN = (
    r"[:,\[]\s*+-?+\d++(?:[eE]|\.(?:(?<=\d{8}\.)|000|\d{9}|\d++[eE]|\d\d++(?<=0)))"
    r"[\deE+-]*+\s*+[,}\]]"
)
# Matches the start of a leaf value that the parser reserialized from a double, object or array.
_RESERIALIZED_LEAF_PATTERN = r"\A(?:-?+\d++\.\d|[{\[])"
_STRING_OR_FLOAT_PATTERN = (
    rf'("{STRING_BODY_PATTERN}"|-?\d++(?![.eE]))|(-?\d[\d.eE+-]*+)'
)

# The parser rejects keys longer than 50,000 characters, so very long keys are truncated first.
_KEY_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_KEY_PATTERN = rf'("{_KEY_CHAR_PATTERN}{{20000}}+){_KEY_CHAR_PATTERN}++("\s*+:)|("{STRING_BODY_PATTERN}"?)'
_TRUNCATE_LONG_KEYS_SQL = f"if(octet_length(data) > 50000, regexp_replace(data, r'{_LONG_KEY_PATTERN}', '$1$2$3'), data)"


def object_schema(*leaves: str, **nested: DataType) -> StructType:
    """Build a JSON object schema from string leaf names and the types of nested fields."""
    types = dict.fromkeys(leaves, TEXT) | nested
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER_PAYLOAD = object_schema(
    "event_id",
    "event_type",
    "occurred_at",
    customer=object_schema(
        "id", "name", "email", "phone", "tier", address=object_schema("city", "country")
    ),
    order=object_schema(
        "order_id",
        "channel",
        "placed_at",
        "currency",
        "total_amount",
        items=ArrayType(
            object_schema("product_id", "qty", "unit_price", "discount_pct")
        ),
        payment=object_schema("method", "status"),
    ),
    metadata=object_schema("is_test_event"),
)

PRODUCT_PAYLOAD = object_schema(
    "product_id",
    "name",
    "category",
    "sub_category",
    "brand",
    "is_available",
    tags=ArrayType(TEXT),
    specs=object_schema("weight_kg", "warranty_yr"),
    pricing=object_schema("cost_price", "list_price"),
    stock=object_schema("qty_on_hand", "reorder_lvl", "warehouse"),
)

_ENVELOPE_VALUES_PATH = f"read.{_NONCE}"
_SENTINEL_SCHEMA = object_schema(_NONCE)
_SENTINEL_JSON = f'{{"{_NONCE}":""}}'


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a schema to the dotted ``paths`` so that the JSON parser skips all other fields."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return object_schema(
        **{
            name: (
                prune_schema(schema[name].dataType, subpaths)
                if all(subpaths)
                else schema[name].dataType
            )
            for name, subpaths in subpaths_by_field.items()
        }
    )


def with_payload(raw: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``data`` into a ``payload`` struct column, which is null for invalid rows.

    The payload is wrapped in a generator to block predicate pushdown. If pushed through a
    projection, each filter on a leaf field would parse the JSON again.
    """
    schema = StructType([*schema, *_SENTINEL_SCHEMA])
    # A type mismatch can make Spark's parser lose its position in the input. The few payloads with
    # a mismatch or a potentially lossy number are reparsed level by level. The regex is guarded by
    # `if` because `and` would also evaluate it whenever a leaf is null.
    has_lossy_number = f"if({_may_contain_double_sql('quick', schema)}, data rlike r'{_LOSSY_NUMBER_PATTERN}', false)"
    fast_path_sql = _let_sql(
        "quick", _parse_object_sql(schema), f"if({has_lossy_number}, null, quick)"
    )
    fallback_sql = _let_sql(
        "tagged", _tag_payload_sql(), _parse_by_level_sql("tagged", schema)
    )
    payload_sql = (
        f"coalesce({fast_path_sql}, if({_is_object_sql()}, {fallback_sql}, null))"
    )
    return raw.withColumn("payload", F.expr(f"explode(array({payload_sql}))"))


def rejects(raw: DataFrame) -> DataFrame:
    """Return the invalid rows, unchanged, with a ``reason``: empty, not_object or malformed."""
    data = F.col("data")
    is_json = _parse_in_envelope_sql(
        TEXT,
        ends_with_mark=f"{_ENVELOPE_VALUES_PATH}[1] = '{_SENTINEL_JSON}'",
        result="true",
    )
    reason = (
        F.when(data.isNull() | data.rlike(r"\A[ \t\r\n]*+\z"), "empty")
        .when(F.expr(is_json), "not_object")
        .otherwise("malformed")
    )
    return raw.filter(f"not {_is_object_sql()}").withColumn("reason", reason)


def _is_object_sql() -> str:
    return f"isnotnull({_parse_object_sql(_SENTINEL_SCHEMA)})"


def _parse_object_sql(schema: StructType) -> str:
    """Build SQL that parses ``data`` as a struct, or null unless it is one well-typed object."""
    return _parse_in_envelope_sql(
        schema,
        f"isnotnull({_ENVELOPE_VALUES_PATH}[1].{_NONCE})",
        f"{_ENVELOPE_VALUES_PATH}[0]",
    )


def _parse_in_envelope_sql(
    data_type: DataType, ends_with_mark: str, result: str
) -> str:
    """Build SQL that returns ``result`` if ``data`` is one JSON value of the given type, else null.

    Spark's parser ignores trailing content after the first value. To detect it, the input is parsed
    as the first of two array elements and accepted only if the second element is the sentinel.
    """
    envelope = f"""concat('{{"{_NONCE}":[', {_TRUNCATE_LONG_KEYS_SQL}, ',{_SENTINEL_JSON}]}}')"""
    schema = object_schema(f"error_{_NONCE}", **{_NONCE: ArrayType(data_type)})
    parsed = f"from_json({envelope}, '{schema.simpleString()}', {_STRICT_JSON_OPTIONS})"
    is_valid = f"read.error_{_NONCE} is null and size({_ENVELOPE_VALUES_PATH}) = 2 and {ends_with_mark}"
    return _let_sql("read", parsed, f"if({is_valid}, {result}, null)")


def _may_contain_double_sql(value: str, data_type: DataType) -> str:
    """Build SQL that is true if any leaf may have been parsed as a double, else false or null."""
    if isinstance(data_type, ArrayType):
        return f"exists({value}, item -> {_may_contain_double_sql('item', data_type.elementType)})"
    if isinstance(data_type, StructType):
        conditions = (
            _may_contain_double_sql(f"{value}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return f"({' or '.join(conditions)})"
    is_reserialized = (
        f"contains({value}, '.') and {value} rlike r'{_RESERIALIZED_LEAF_PATTERN}'"
    )
    return f"{is_reserialized} or contains({value}, 'Infinity')"


def _tag_payload_sql() -> str:
    """Build SQL that quotes and tags a valid payload's floats and prefixes strings with ``~``."""
    trimmed = f"substring({_TRUNCATE_LONG_KEYS_SQL}, instr(data, '{{'))"
    tagged = f"""regexp_replace({trimmed}, r'{_STRING_OR_FLOAT_PATTERN}', '$1"{_NONCE}$2"')"""
    quoted = f"""replace({tagged}, '"{_NONCE}"')"""
    return f"""regexp_replace({quoted}, r'"({STRING_BODY_PATTERN})"', '"~$1"')"""


def _parse_by_level_sql(json_expr: str, data_type: StructType | ArrayType) -> str:
    """Build SQL that parses tagged JSON one level at a time, as strings to avoid type mismatches.

    The ``~`` prefix on every string distinguishes ``"[]"`` from ``[]`` once quotes are stripped.
    """
    untagged = f"""regexp_replace({json_expr}, r'"~({STRING_BODY_PATTERN})"', '"$1"')"""
    if data_type == ArrayType(TEXT):
        return f"transform({_from_json_sql(untagged, 'array<string>')}, leaf -> {_strip_number_tags_sql('leaf')})"
    if isinstance(data_type, ArrayType):
        element = _parse_by_level_sql("element", data_type.elementType)
        return f"transform({_from_json_sql(json_expr, 'array<string>')}, element -> {element})"
    fields = ", ".join(
        f"'{field.name}', {_parse_field_sql(json_expr, field)}" for field in data_type
    )
    leaves = _from_json_sql(untagged, object_schema(*data_type.names).simpleString())
    value = _let_sql("leaves", leaves, f"named_struct({fields})")
    return f"if(startswith({json_expr}, '{{'), {value}, null)"


def _parse_field_sql(parent_expr: str, field: StructField) -> str:
    name, data_type = field.name, field.dataType
    if data_type == TEXT:
        return _strip_number_tags_sql(f"leaves.`{name}`")
    json_expr = f"{_from_json_sql(parent_expr, f'`~{name}` string')}.`~{name}`"
    return _let_sql(
        f"{name}_text", json_expr, _parse_by_level_sql(f"{name}_text", data_type)
    )


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', map({_UNLIMITED_JSON_OPTIONS}))"


def _strip_number_tags_sql(leaf: str) -> str:
    return f"""regexp_replace({leaf}, '"?{_NONCE}([^"]*)"?', '$1')"""


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``value`` to ``name`` in ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
