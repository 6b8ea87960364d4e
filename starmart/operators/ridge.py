"""Distributed ridge regression for coefficient vectors too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.storage.scratch import checkpoint, checkpoint_with_metrics


class NotConvergedError(RuntimeError):
    """Raised when an iterative solver reaches its iteration limit without converging."""


def fit_ridge(
    design_df: DataFrame,
    penalty: float,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> DataFrame:
    """Minimise `sum(weight * (y - sum(x * coefficient))**2) + penalty * sum(coefficient**2)`.

    MLlib broadcasts its coefficient vector, which does not scale to one coefficient per player as players are
    added. This solver stores vectors as DataFrames instead. It uses the Chronopoulos and Gear (1989) variant of
    conjugate gradients with diagonal preconditioning, which needs one pass and two sums per iteration. The normal
    matrix, which has an entry for each pair of features, is never materialised.

    Args:
        design_df: Sparse design matrix with one row per non-zero entry: `sample`, `feature` and `x`,
            plus the sample's `y` and `weight`.
        tolerance: Stop once the residual of the normal equations has shrunk by this factor.

    Returns:
        One row per `feature`, with its `coefficient`.

    Raises:
        NotConvergedError: The tolerance was not reached within `max_iterations`.
    """
    design_df = checkpoint(design_df)
    state_df = checkpoint(
        design_df.groupBy("feature").agg(
            F.expr(f"sum(weight * x * x) + {penalty}D AS diagonal"),
            F.expr("sum(weight * x * y) AS residual"),
            *(
                F.expr(f"0D AS {name}")
                for name in ("coefficient", "direction", "direction_image")
            ),
        )
    )
    initial_sq_norm = prev_sq_norm = prev_step_size = None
    for _ in range(max_iterations):
        preconditioned_df = state_df.withColumn("probe", F.expr("residual / diagonal"))
        product_df = preconditioned_df.join(
            _normal_product(design_df, preconditioned_df.select("feature", "probe")),
            "feature",
        )
        state_df, metrics = checkpoint_with_metrics(
            product_df.withColumn("image", F.expr(f"image + {penalty}D * probe")),
            norm="coalesce(sum(residual * probe), 0)",
            curvature="sum(image * probe)",
        )
        sq_norm = metrics["norm"]
        initial_sq_norm = initial_sq_norm or sq_norm
        if sq_norm <= tolerance**2 * initial_sq_norm:
            return state_df.select("feature", "coefficient")
        momentum = sq_norm / prev_sq_norm if prev_sq_norm else 0.0
        step_size = sq_norm / (
            metrics["curvature"]
            - (momentum * sq_norm / prev_step_size if prev_step_size else 0.0)
        )
        state_df = _update_cg_state(state_df, momentum, step_size)
        prev_sq_norm, prev_step_size = sq_norm, step_size
    raise NotConvergedError(
        f"Ridge regression has not converged after {max_iterations} iterations"
    )


def _normal_product(design_df: DataFrame, vector_df: DataFrame) -> DataFrame:
    """Multiply X'WX by the `probe` column of `vector_df` and return the product as `image`."""
    fitted_df = (
        design_df.join(vector_df, "feature")
        .groupBy("sample")
        .agg(F.expr("sum(x * probe) AS fitted"))
    )
    return (
        design_df.join(fitted_df, "sample")
        .groupBy("feature")
        .agg(F.expr("sum(weight * x * fitted) AS image"))
    )


def _update_cg_state(
    state_df: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    direction_sql = f"(probe + {momentum!r}D * direction)"
    direction_image_sql = f"(image + {momentum!r}D * direction_image)"
    return state_df.selectExpr(
        "feature",
        "diagonal",
        f"residual - {step_size!r}D * {direction_image_sql} AS residual",
        f"coefficient + {step_size!r}D * {direction_sql} AS coefficient",
        f"{direction_sql} AS direction",
        f"{direction_image_sql} AS direction_image",
    )
