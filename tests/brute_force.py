"""NumPy reference implementations of the training steps, used to verify the distributed versions."""

from __future__ import annotations

import numpy as np
import pandas as pd


def load_labelled_features(tables_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the median-imputed features and the labels of the labelled rows, indexed by row id."""
    orders = (
        pd.read_parquet(f"{tables_dir}/processed_orders.parquet")
        .set_index("row_id")
        .sort_index()
    )
    orders = orders[orders.is_satisfied.isin([0, 1])]
    features = orders.drop(
        columns=["batch_no", "order_id", "review_score", "is_satisfied"]
    ).astype(float)
    return features.fillna(features.median().fillna(0)), orders.is_satisfied.astype(int)


def standardize(features: pd.DataFrame, reference: pd.DataFrame) -> pd.DataFrame:
    return (features - reference.mean()) / reference.std(ddof=0).where(
        reference.nunique() > 1, 1
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margin))


def fit_logistic_regression(
    features: pd.DataFrame, labels: pd.Series, c: float = 1, balanced: bool = True
) -> np.ndarray:
    """Fit using Newton's method and return the coefficients followed by the intercept."""
    x = np.column_stack([features, np.ones(len(labels))])
    y = labels.to_numpy()
    weight = c * (len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y)))
    penalty = np.diag([*[1.0] * features.shape[1], 0.0])
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = sigmoid(x @ beta)
        hessian = (x.T * (weight * p * (1 - p))) @ x + penalty
        beta -= np.linalg.solve(hessian, x.T @ (weight * (p - y)) + penalty @ beta)
    return beta


def predict_probabilities(features: pd.DataFrame, beta: np.ndarray) -> np.ndarray:
    return sigmoid(features.to_numpy() @ beta[:-1] + beta[-1])


def pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels == 1].to_numpy(), scores[labels == 0].to_numpy()
    )
    return float((np.sign(differences).mean() + 1) / 2)


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with infinity on the diagonal."""
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances
