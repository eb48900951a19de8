"""Logistic regression with L2 regularisation towards prior weights rather than zero.

MLlib's penalty shrinks every weight towards zero, which gives a constant model when training data is scarce. Here
the prior dominates until there is enough data to outweigh it. Each Newton step is one aggregation over all examples.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# Round weights to this many decimals to hide floating-point noise from non-deterministic summation order.
DECIMALS = 6
# Newton's method converges quadratically, so the error left after a step this small is negligible.
STEP_TOLERANCE = 0.01


def predict_probability(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the predicted probability for the given feature columns and weights."""
    log_odds = " + ".join(
        f"{float(weight)!r}D * {name}"
        for name, weight in zip(features, weights, strict=True)
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_logistic(
    train_df: DataFrame,
    features: Sequence[str],
    label_col: str,
    prior_weights: Sequence[float],
    reg_param: float,
) -> list[float]:
    """Return the weights that minimise log loss plus `reg_param` times half the squared distance to `prior_weights`."""
    upper_indices = np.triu_indices(len(features))
    gradient_exprs = [f"sum((int({label_col}) - chance) * {name})" for name in features]
    hessian_exprs = [
        f"sum(chance * (1 - chance) * {features[i]} * {features[j]})"
        for i, j in zip(*upper_indices)
    ]
    weights = np.array(prior_weights, float)
    step = np.zeros(len(features))
    prev_gradient_norm = np.inf
    while True:
        scored_df = train_df.withColumn(
            "chance", predict_probability(features, weights + step)
        )
        sums = np.array(
            [
                total or 0.0
                for total in scored_df.selectExpr(
                    *gradient_exprs, *hessian_exprs
                ).first()
            ]
        )
        gradient = sums[: len(features)] - reg_param * (weights + step - prior_weights)
        if np.linalg.norm(gradient) > prev_gradient_norm:
            step /= 2
            continue
        hessian = np.zeros((len(features), len(features)))
        hessian[upper_indices] = hessian.T[upper_indices] = sums[len(features) :]
        weights = weights + step
        prev_gradient_norm = np.linalg.norm(gradient)
        step = np.linalg.solve(hessian + reg_param * np.eye(len(features)), gradient)
        if np.abs(step).max() <= STEP_TOLERANCE:
            return (weights + step).round(DECIMALS).tolist()
