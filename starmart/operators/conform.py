"""Conform a loosely typed DataFrame to a declared schema, matching columns by name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.functions.convert import conversion_fails, convert, typed_null, quote
from starmart.schema import get_field_types


def conform(
    df: DataFrame, schema: StructType, *, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select and cast the columns of `schema` in schema order, followed by the columns in `keep`.

    Columns missing from `df` are filled with nulls. A value that cannot be converted also becomes null or,
    with `strict`, fails the job with a message that names the column and the value.
    """
    source_types = get_field_types(df.schema)
    select_exprs = []
    for name, target_type in get_field_types(schema).items():
        column = quote(name)
        expr = (
            convert(column, source_types[name], target_type)
            if name in source_types
            else typed_null(target_type)
        )
        if strict and source_types.get(name, target_type) != target_type:
            error_prefix = f"'Column {name} holds a value that is no {target_type.simpleString()}: '"
            error_expr = (
                f"raise_error(concat({error_prefix}, CAST({column} AS STRING)))"
            )
            expr = f"IF({conversion_fails(column, source_types[name], target_type)}, {error_expr}, {expr})"
        select_exprs.append(column if expr == column else f"{expr} AS {column}")
    select_exprs += map(quote, keep)
    return (
        df
        if select_exprs == [quote(name) for name in source_types]
        else df.selectExpr(*select_exprs)
    )


def unconvertible_columns(df: DataFrame, schema: StructType) -> Column:
    """Return an array column listing, for each row, the columns whose value `conform` cannot convert."""
    source_types = get_field_types(df.schema)
    name_exprs = [
        f"IF({conversion_fails(quote(name), source_types[name], target_type)}, '{name}', NULL)"
        for name, target_type in get_field_types(schema).items()
        if source_types.get(name, target_type) != target_type
    ]
    return F.expr(
        f"array_compact(CAST(array({', '.join(name_exprs)}) AS ARRAY<STRING>))"
    )
