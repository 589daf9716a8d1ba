"""Ordinary least squares from aggregated moments, per group or over a rolling window.

A fit contains the row count `n`, the intercept `beta0`, one `beta<i>` per predictor, each
coefficient's standard error `beta<i>_error`, and the residual standard error `stderr`. All but `n`
are null when the solution is not unique.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.student import critical_t

# A predictor is redundant if the others leave less than this fraction of its variance unexplained,
# or if its variance is only rounding error relative to its mean.
_COLLINEARITY_TOLERANCE = 1e-11
_ZERO_VARIANCE_TOLERANCE = 1e-26
# Residuals below this fraction of the target's variance are rounding error on a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-14


def fit_groups(
    df: DataFrame, keys: Sequence[str], target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit one model per key, or a global model if there are no keys. Only moments are shuffled."""
    return _solve_least_squares(
        df.groupBy(*keys).agg(*_moment_aggregates([*predictors, target])),
        keys,
        len(predictors),
    )


def fit_rolling(
    df: DataFrame,
    index_col: str,
    target: str,
    predictors: Sequence[str],
    step: int,
    window_size: int,
) -> DataFrame:
    """Return every `step`-th row with a fit over the `window_size` rows up to and including it.

    `index_col` is a 1-based row number. Rows are grouped into blocks of `window_size`, so a window
    is the tail of one block plus the head of the next. Sums are only added, never subtracted, so
    an outlier causes no rounding error once it has left the window. To keep the sums well
    conditioned, values are shifted by the first row of the head, which all windows ending in that
    block contain. The rows between two fits are pre-aggregated before the shuffle.
    """
    variables = [*predictors, target]
    block = f"({index_col} - 1) DIV {window_size}"
    first_fit = f"({index_col} + {step - 1}) DIV {step} * {step}"
    last_fit = f"({index_col} + {window_size - 1}) DIV {step} * {step}"
    origin_template = (
        f"max(IF({index_col} = _block * {window_size} + 1, {{}}, NULL)) AS {{}}"
    )
    shifts = [f"(_mean{i} - _origin{i})" for i in range(len(variables))]
    terms = {"n": "n", **{f"_sum{i}": f"n * {shift}" for i, shift in enumerate(shifts)}}
    terms |= {
        _cross_product_name(
            i, j
        ): f"{_cross_product_name(i, j)} + n * {shifts[i]} * {shifts[j]}"
        for i, j in _index_pairs(variables)
    }
    window_sum_template = (
        "sum(IF(_is_head, {0}, 0)) OVER (PARTITION BY _block ORDER BY _fit) + "
        "sum(IF(_is_head, 0, {0})) OVER (PARTITION BY _block ORDER BY _fit DESC) AS {0}"
    )
    origin_cols = [f"_origin{i}" for i in range(len(variables))]
    fitted_row = F.when(F.col(index_col) == F.col("_fit"), F.struct(*df.columns)).alias(
        "_row"
    )
    moments = (
        df.selectExpr(
            "*",
            f"stack(2, true, {block}, {first_fit}, false, {block} + 1, {last_fit})"
            " AS (_is_head, _block, _fit)",
        )
        .filter(f"(_fit + {window_size - 1}) DIV {window_size} = _block + 1")
        .groupBy("_block", "_fit", "_is_head", fitted_row)
        .agg(
            *_moment_aggregates(variables),
            *map(F.expr, map(origin_template.format, variables, origin_cols)),
        )
        .withColumns(
            {
                name: F.expr(f"max({name}) OVER (PARTITION BY _block)")
                for name in origin_cols
            }
        )
        .withColumns({name: F.expr(term) for name, term in terms.items()})
        .selectExpr("_row", *origin_cols, *map(window_sum_template.format, terms))
        .filter("_row IS NOT NULL")
        .selectExpr(
            "_row.*",
            "n",
            *(f"_origin{i} + _sum{i} / n AS _mean{i}" for i in range(len(variables))),
            *(
                f"{_cross_product_name(i, j)} - _sum{i} * _sum{j} / n AS {_cross_product_name(i, j)}"
                for i, j in _index_pairs(variables)
            ),
        )
    )
    return _solve_least_squares(moments, df.columns, len(predictors))


def zero_insignificant_coefficients(
    fits: DataFrame, n_predictors: int, confidence: float
) -> DataFrame:
    """Set each coefficient that fails a two-sided t-test to 0, without refitting."""
    coefficients = {
        name: F.expr(f"IF(abs({name}) < _critical * {name}_error, 0D, {name})")
        for name in coefficient_names(n_predictors)
    }
    critical_value = critical_t(f"n - {n_predictors + 1}", confidence)
    return (
        fits.withColumn("_critical", critical_value)
        .withColumns(coefficients)
        .drop("_critical")
    )


def prediction_expr(predictors: Sequence[str]) -> Column:
    """Return the fitted value for a row that has both predictor and coefficient columns."""
    products = (f"beta{i} * {name}" for i, name in enumerate(predictors, 1))
    return F.expr(" + ".join(["beta0", *products]))


def coefficient_names(n_predictors: int) -> list[str]:
    return [f"beta{i}" for i in range(n_predictors + 1)]


def _moment_aggregates(variables: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the count, means and centred cross-products."""
    moments = [
        "count(*) AS n",
        *(f"avg({name}) AS _mean{i}" for i, name in enumerate(variables)),
        *(
            f"covar_pop({variables[i]}, {variables[j]}) * count(*) AS {_cross_product_name(i, j)}"
            for i, j in _index_pairs(variables)
        ),
    ]
    return list(map(F.expr, moments))


def _index_pairs(variables: Sequence) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(variables)), 2))


def _cross_product_name(i: int, j: int) -> str:
    """Return the column name for entry (i, j) of the symmetric centred cross-product matrix."""
    return f"_m{min(i, j)}_{max(i, j)}"


def _solve_least_squares(
    moments: DataFrame, passthrough_cols: Sequence[str], p: int
) -> DataFrame:
    """Apply the sweep operator (Goodnight, 1979) to the `p` predictors, one projection per step.

    The swept matrix holds the slopes in the target's column, the residual sum of squares in the
    target's diagonal entry, and the negated inverse elsewhere. A null pivot nulls the whole fit.
    """
    indices = range(p + 1)
    retained_cols = [
        *passthrough_cols,
        "n",
        *(f"_{stat}{i}" for stat in ("mean", "spread") for i in indices),
    ]
    df = moments.selectExpr(
        "*", *(f"{_cross_product_name(i, i)} AS _spread{i}" for i in indices)
    )
    for k in range(p):
        tolerance = f"greatest({_COLLINEARITY_TOLERANCE} * _spread{k}, {_ZERO_VARIANCE_TOLERANCE} * n * _mean{k} * _mean{k})"
        pivot = f"IF(nanvl({_cross_product_name(k, k)}, 0) > {tolerance}, {_cross_product_name(k, k)}, NULL)"
        entries = []
        for i, j in _index_pairs(indices):
            if i == j == k:
                swept = "-_scale"
            elif k in (i, j):
                swept = f"{_cross_product_name(i, j)} * _scale"
            else:
                swept = f"{_cross_product_name(i, j)} - {_cross_product_name(i, k)} * ({_cross_product_name(k, j)} * _scale)"
            entries.append(f"{swept} AS {_cross_product_name(i, j)}")
        df = df.selectExpr("*", f"1 / {pivot} AS _scale").selectExpr(
            *retained_cols, *entries
        )

    residual_ss = f"IF({_cross_product_name(p, p)} <= {_PERFECT_FIT_TOLERANCE} * _spread{p}, 0D, {_cross_product_name(p, p)})"
    explained_mean = " + ".join(
        f"{_cross_product_name(i, p)} * _mean{i}" for i in range(p)
    )
    leverage = " - ".join(
        f"{_cross_product_name(i, j)} * _mean{i} * _mean{j}"
        for i in range(p)
        for j in range(p)
    )
    return df.selectExpr(
        "*", f"sqrt(try_divide({residual_ss}, n - {p + 1})) AS stderr"
    ).selectExpr(
        *passthrough_cols,
        "n",
        f"_mean{p} - ({explained_mean}) AS beta0",
        *(f"{_cross_product_name(i, p)} AS beta{i + 1}" for i in range(p)),
        "stderr",
        f"stderr * sqrt(1 / n - {leverage}) AS beta0_error",
        *(
            f"stderr * sqrt(-{_cross_product_name(i, i)}) AS beta{i + 1}_error"
            for i in range(p)
        ),
    )
