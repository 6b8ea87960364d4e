"""Safe column type conversions that return null instead of coercing invalid values or raising.

A value that cannot be represented exactly becomes null, regardless of the session's ANSI mode and time
zone. The functions take and return SQL expression strings: feeds have dozens of columns, and one
`selectExpr` is much faster to build than the equivalent tree of `Column` objects.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INTEGRAL_DECIMAL_PATTERN = r"^\s*([+-]?\d+)\.0*\s*\z"
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z"
DATE_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2})"
ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d+)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?\z"
)

LIST_SEPARATOR = "|"

_FLOAT_TYPES = (FloatType, DoubleType)
_NESTED_TYPES = (ArrayType, MapType, StructType)


def quote(name: str) -> str:
    """Quote a column name so that dots are not parsed as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def typed_null(data_type: DataType) -> str:
    """Return a SQL NULL literal cast to `data_type`."""
    return f"CAST(NULL AS {data_type.simpleString()})"


def convert(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Convert the SQL expression `expr` from `source_type` to `target_type`, treating NaN as null.

    Struct fields are matched by name, case-sensitively. Fields missing from the source are null.
    """
    expr = _nan_to_null(expr, source_type)
    if source_type.simpleString() == target_type.simpleString():
        return expr
    match target_type:
        case StructType():
            converted = _to_struct(expr, source_type, target_type)
        case ArrayType():
            converted = _to_array(expr, source_type, target_type)
        case IntegralType():
            converted = _to_integer(expr, source_type, target_type)
        case DoubleType():
            converted = _to_double(expr, source_type)
        case BooleanType():
            converted = _to_boolean(expr, source_type)
        case StringType():
            converted = _to_string(expr, source_type)
        case DateType():
            converted = _to_date(expr, source_type)
        case TimestampNTZType():
            converted = _to_timestamp_ntz(expr, source_type)
        case _:
            raise TypeError(f"No conversion to {target_type.simpleString()} is defined")
    return converted or typed_null(target_type)


def conversion_fails(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Return a SQL predicate that is true when `expr` is neither null nor NaN but converts to null."""
    return f"({_nan_to_null(expr, source_type)} IS NOT NULL AND {convert(expr, source_type, target_type)} IS NULL)"


def _nan_to_null(expr: str, source_type: DataType) -> str:
    return f"nanvl({expr}, NULL)" if isinstance(source_type, _FLOAT_TYPES) else expr


def _extract_and_cast(expr: str, pattern: str, type_name: str) -> str:
    return f"try_cast(regexp_extract({expr}, r'{pattern}', 1) AS {type_name})"


def _to_struct(expr: str, source_type: DataType, target_type: StructType) -> str | None:
    if not isinstance(source_type, StructType):
        return None
    field_exprs = []
    for field in target_type:
        if field.name in source_type.names:
            field_expr = convert(
                f"{expr}.{quote(field.name)}",
                source_type[field.name].dataType,
                field.dataType,
            )
        else:
            field_expr = typed_null(field.dataType)
        field_exprs.append(f"{field_expr} AS {quote(field.name)}")
    return f"IF({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"


def _to_array(expr: str, source_type: DataType, target_type: ArrayType) -> str | None:
    if not isinstance(source_type, ArrayType):
        return None
    return f"transform({expr}, item -> {convert('item', source_type.elementType, target_type.elementType)})"


def _to_integer(expr: str, source_type: DataType, target_type: DataType) -> str | None:
    type_name = target_type.simpleString()
    match source_type:
        case StringType():
            from_decimal = _extract_and_cast(expr, INTEGRAL_DECIMAL_PATTERN, type_name)
            return f"IF(contains({expr}, '.'), {from_decimal}, try_cast({expr} AS {type_name}))"
        case FractionalType():
            return f"IF({expr} % 1 = 0, try_cast({expr} AS {type_name}), NULL)"
        case IntegralType() | BooleanType():
            return f"try_cast({expr} AS {type_name})"
    return None


def _to_double(expr: str, source_type: DataType) -> str | None:
    match source_type:
        case StringType():
            return _extract_and_cast(expr, DECIMAL_PATTERN, "DOUBLE")
        case NumericType():
            return f"CAST({expr} AS DOUBLE)"
    return None


def _to_boolean(expr: str, source_type: DataType) -> str | None:
    match source_type:
        case StringType():
            return f"try_cast({expr} AS BOOLEAN)"
        case NumericType():
            return f"({expr} != 0)"
    return None


def _to_string(expr: str, source_type: DataType) -> str:
    if isinstance(source_type, _FLOAT_TYPES):
        # A season stored as the double 2024.0 must produce the same key as the string '2024'.
        integer_expr = _to_integer(expr, source_type, LongType())
        return f"coalesce(CAST({integer_expr} AS STRING), CAST({expr} AS STRING))"
    if isinstance(source_type, ArrayType) and not isinstance(
        source_type.elementType, _NESTED_TYPES
    ):
        return f"array_join(CAST({expr} AS ARRAY<STRING>), '{LIST_SEPARATOR}')"
    if isinstance(source_type, _NESTED_TYPES):
        return f"to_json({expr})"
    return f"CAST({expr} AS STRING)"


def _to_date(expr: str, source_type: DataType) -> str | None:
    if isinstance(source_type, StringType):
        return _extract_and_cast(expr, DATE_PREFIX_PATTERN, "DATE")
    timestamp_expr = _to_timestamp_ntz(expr, source_type)
    return timestamp_expr and f"CAST({timestamp_expr} AS DATE)"


def _to_timestamp_ntz(expr: str, source_type: DataType) -> str | None:
    """Convert to TIMESTAMP_NTZ. Strings keep their local time and drop any offset; instants use UTC."""
    match source_type:
        case StringType():
            return _extract_and_cast(expr, ISO_TIMESTAMP_PATTERN, "TIMESTAMP_NTZ")
        case DateType() | TimestampNTZType():
            return f"CAST({expr} AS TIMESTAMP_NTZ)"
        case TimestampType():
            return _from_epoch(f"unix_micros({expr})")
        case LongType():
            # Spark reads nanosecond-precision Parquet timestamps as BIGINT.
            return _from_epoch(f"({expr} DIV 1000)")
    return None


def _from_epoch(microseconds: str) -> str:
    return f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + {microseconds} * INTERVAL '0.000001' SECOND)"
