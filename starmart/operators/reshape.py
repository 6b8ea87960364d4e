"""Operators that reshape DataFrames: union, projection and unpivot."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

HOME, AWAY = 0, 1


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree so that Spark analyses each DataFrame only O(log n) times.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )


def project(df: DataFrame, column_exprs: Mapping[str, str]) -> DataFrame:
    """Select one SQL expression for each output column."""
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))


def unpivot_home_away(df: DataFrame, column_templates: Mapping[str, str]) -> DataFrame:
    """Unpivot each row into a home row and an away row, identified by `side_no`, in a single scan.

    In `column_templates`, `{side}` expands to `home` or `away`, and `{other}` to the opposite side.
    Each output column depends only on its own inputs, so unused columns are pruned from the scan.
    """

    def build_side_expr(template: str) -> str:
        home_expr = template.format(side="home", other="away")
        away_expr = template.format(side="away", other="home")
        return (
            home_expr
            if home_expr == away_expr
            else f"IF(side_no = {HOME}, {home_expr}, {away_expr})"
        )

    exploded_df = df.selectExpr("*", f"explode(array({HOME}, {AWAY})) AS side_no")
    return project(
        exploded_df,
        {name: build_side_expr(template) for name, template in column_templates.items()}
        | {"side_no": "side_no"},
    )


def unpivot_measures(
    df: DataFrame,
    id_columns: Sequence[str],
    measures: Mapping[str, str],
    label: str = "measure",
) -> DataFrame:
    """Unpivot to one (`label`, `value`) row per non-null measure. `measures` maps labels to SQL expressions."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in measures.items())
    unpivoted_df = df.selectExpr(
        *id_columns, f"stack({len(measures)}, {stack_args}) AS ({label}, value)"
    )
    return unpivoted_df.filter("value IS NOT NULL")
