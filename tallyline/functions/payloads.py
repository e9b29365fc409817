"""JSON parsing and serialization for messages and metrics files."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tallyline.schemas import STRING, make_schema

# Random sentinels that a payload cannot predict: the opening and closing envelope keys and the quoted-number prefix.
_OPENING, _CLOSING, _NUMBER_MARK = (uuid.uuid4().hex[:12] for _ in range(3))

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'flaw')"

# Captures everything from the previous match up to the next numeric or NaN value, then the value itself.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"N\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(NaN|-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+)(?!\s*+:)"
)

# Matches numbers that ``from_json`` may have reformatted when reading them into a string field.
_REFORMATTED_NUMBER_PATTERN = r'^(?:-?\d+\.\d|-0$|"-?Infinity)'


def parse_json(
    df: DataFrame, input_col: str, schema: StructType | MapType, output_col: str
) -> DataFrame:
    """Parse a string or binary JSON column into ``output_col``.

    The result is null unless the input is exactly one complete object. Missing fields, unquoted NaNs and type
    mismatches become null without affecting other fields. Numbers in string fields keep their original text.

    ``from_json`` alone cannot guarantee this: it ignores trailing text, coerces any value to a string and
    discards a whole array if one element is invalid. The input is therefore wrapped in an envelope that stays
    intact only for a single JSON value. The few rows with corrupt or ambiguous results are reparsed as VARIANT,
    which is slower but exposes each value's type. This fallback quotes numbers to preserve their digits.
    """
    envelope_schema = make_schema(parts=MapType(STRING, ArrayType(schema)))
    json_sql = f"""concat('{{"parts":{{"{_OPENING}":[', CAST(`{input_col}` AS STRING), '],"{_CLOSING}":[]}}}}')"""
    fast_sql = f"from_json({json_sql}, '{make_schema(envelope_schema, flaw=STRING).simpleString()}', {_STRICT_OPTIONS})"
    variant_sql = f"""try_parse_json(regexp_replace({json_sql}, r'{_NEXT_NUMBER_PATTERN}', '$1"{_NUMBER_MARK}$2"'))"""
    fallback_sql = _let(
        "tree",
        variant_sql,
        _let(
            "exact", _from_variant("tree", envelope_schema), _unwrap_if_intact("exact")
        ),
    )
    needs_fallback = f"_json.flaw IS NOT NULL OR {_may_hold_raw_json(_unwrap_envelope('_json'), schema) or 'false'}"
    parsed_df = df.withColumn("_json", F.expr(fast_sql))
    parsed_df = parsed_df.withColumn(
        "_json",
        F.expr(f"IF({needs_fallback}, {fallback_sql}, {_unwrap_if_intact('_json')})"),
    )
    # The generator blocks predicate pushdown, which would otherwise duplicate the parsing in downstream filters.
    return parsed_df.withColumn(output_col, F.expr("explode(array(_json))")).drop(
        "_json"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that evaluates ``value`` once and binds it to ``name`` in ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _unwrap_envelope(envelope: str) -> str:
    return f"get({envelope}.parts['{_OPENING}'], 0)"


def _unwrap_if_intact(envelope: str) -> str:
    parts = f"{envelope}.parts"
    is_intact = f"size({parts}) = 2 AND size({parts}['{_OPENING}']) = 1 AND {parts}['{_CLOSING}'] IS NOT NULL"
    return f"IF({is_intact}, {_unwrap_envelope(envelope)}, NULL)"


def _from_variant(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL expression that converts a VARIANT to ``data_type``, setting mismatched values to null."""
    item = f"item{depth}"
    map_sql = f"try_cast({value} AS MAP<STRING, VARIANT>)"
    if isinstance(data_type, ArrayType):
        element_sql = _from_variant(item, data_type.elementType, depth + 1)
        return (
            f"transform(try_cast({value} AS ARRAY<VARIANT>), {item} -> {element_sql})"
        )
    if isinstance(data_type, MapType):
        return f"transform_values({map_sql}, (key, {item}) -> {_from_variant(item, data_type.valueType, depth + 1)})"
    if isinstance(data_type, StructType):
        fields_sql = ", ".join(
            f"'{field.name}', "
            + _from_variant(f"{item}['{field.name}']", field.dataType, depth + 1)
            for field in data_type
        )
        return _let(
            item, map_sql, f"IF({item} IS NULL, NULL, named_struct({fields_sql}))"
        )
    text_sql = f"try_cast({value} AS STRING)"
    number_sql = f"try_cast(nullif(substr({text_sql}, {len(_NUMBER_MARK) + 1}), 'NaN') AS {data_type.simpleString()})"
    string_sql = (
        f"IF(schema_of_variant({value}) = 'STRING', {text_sql}, NULL)"
        if data_type == STRING
        else "NULL"
    )
    return f"IF(startswith({text_sql}, '{_NUMBER_MARK}'), {number_sql}, {string_sql})"


def _may_hold_raw_json(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL predicate that checks whether a string in ``value`` may have been coerced from another JSON type.

    Returns an empty string if ``data_type`` contains no string values.
    """
    if isinstance(data_type, StructType):
        predicates = (
            _may_hold_raw_json(f"{value}.{field.name}", field.dataType, depth)
            for field in data_type
        )
        return " OR ".join(filter(None, predicates))
    if isinstance(data_type, MapType):
        return _may_hold_raw_json(
            f"map_values({value})", ArrayType(data_type.valueType), depth
        )
    if isinstance(data_type, ArrayType):
        predicate = _may_hold_raw_json(f"item{depth}", data_type.elementType, depth + 1)
        return predicate and f"exists({value}, item{depth} -> {predicate})"
    if data_type == STRING:
        is_number = f"octet_length({value}) < 32 AND {value} RLIKE r'{_REFORMATTED_NUMBER_PATTERN}'"
        return f"startswith({value}, '{{') OR startswith({value}, '[') OR {value} IN ('true', 'false') OR {is_number}"
    return ""


def encode_json(value: Column) -> Column:
    """Serialize to single-line JSON, including null fields and leaving non-ASCII text unescaped."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def encode_base64(data: Column) -> Column:
    """Encode as Base64, removing the line breaks that Spark inserts every 76 characters."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def sum_map_values(counts: Column) -> Column:
    """Sum a map's non-null values, returning 0 if there are none and null if the map is null."""
    return F.aggregate(
        F.array_compact(F.map_values(counts)),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
