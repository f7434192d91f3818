"""Training data helpers and NumPy reference implementations for validating the models."""

import numpy as np

from matchflow.plans.specs import render_sql
from matchflow.schemas import REQUEST_NUMERIC_FIELDS
from tests.helpers import run_sql

SERVED_INPUTS = [*REQUEST_NUMERIC_FIELDS, "ls_winner_away_team", "ls_winner_home_team"]
PROBABILITIES = ["p_draw", "p_away", "p_home"]


def load_design_matrix(folder):
    query = f"""
        SELECT * FROM ({render_sql("design_matrix")})
        JOIN ({render_sql("holdout_split")}) USING (match_id, label)
        JOIN (SELECT match_id, league, season FROM training_matches) USING (match_id)
    """
    return run_sql(query, folder).to_pandas().set_index("match_id").sort_index()


def to_pandas_by_match_id(df):
    return df.toArrow().to_pandas().set_index("match_id").sort_index()


def min_max_scale(df, train_df, columns):
    mins = train_df[columns].min()
    ranges = train_df[columns].max() - train_df[columns].min()
    return ((df[columns] - mins) / ranges.where(ranges > 0, np.inf)).to_numpy()


def probabilities(features, weights):
    logits = weights[0] + np.asarray(features) @ weights[1:]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def gradient(features, labels, weights, c=1.0, balanced=False):
    """Return the gradient of the L2-regularised log loss; row 0 corresponds to the intercepts."""
    labels = np.asarray(labels)
    class_weight = len(labels) / (3 * np.bincount(labels)) if balanced else np.ones(3)
    sample_weight = class_weight[labels]
    errors = (
        (probabilities(features, weights) - np.eye(3)[labels])
        * sample_weight[:, None]
        * c
    )
    return np.vstack(
        [errors.sum(axis=0), np.asarray(features).T @ errors + weights[1:]]
    )


def objective(features, labels, weights):
    true_class_probs = probabilities(features, weights)[np.arange(len(labels)), labels]
    return -np.log(true_class_probs.clip(1e-300)).sum() + (weights[1:] ** 2).sum() / 2


def solve_optimal_weights(features, labels):
    """Find the weights that minimise the objective (c = 1) using damped Newton's method."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag(np.repeat(np.arange(design.shape[1]) > 0, 3))
    weights = np.zeros((design.shape[1], 3))
    for _ in range(200):
        grad = gradient(features, labels, weights)
        if np.abs(grad).max() < 1e-6:
            return weights
        probs = probabilities(features, weights)
        softmax_jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = np.einsum(
            "ni,nab,nj->iajb", design, softmax_jacobian, design, optimize=True
        )
        step = np.linalg.lstsq(hessian.reshape(penalty.shape) + penalty, grad.ravel())[
            0
        ]
        step = step.reshape(weights.shape)
        max_loss = objective(features, labels, weights) + 1e-9
        while objective(features, labels, weights - step) > max_loss:
            step /= 2
        weights -= step
    raise AssertionError("The plain solver did not converge.")


def brute_force_neighbours(points, ids, query, k=5):
    """Return (distance, id) for the query's k nearest neighbours using exhaustive search."""
    distances = np.sqrt(sum(diff * diff for diff in (points - query).T))
    return sorted(zip(distances.tolist(), ids))[:k]
