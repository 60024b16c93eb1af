"""Single-machine reference implementations of the features, logistic regression and AUC on per-flight rows."""

import numpy as np
import pandas as pd

from ontime.sources.tables import table_location

CODE_COLUMNS = ["origin", "dest", "op_unique_carrier"]


def read_rows(data_dir: str, table_name: str = "flights") -> pd.DataFrame:
    df = pd.read_parquet(table_location(data_dir, table_name))
    df = df.assign(dep_hour=df.crs_dep_time // 100, fl_month=df.fl_date.dt.month)
    if "dep_delay" in df:
        df = df.assign(
            minutes=df.dep_delay.fillna(0), is_delayed=(df.dep_delay > 15).astype(int)
        )
    return df


def usable_rows(data_dir: str) -> pd.DataFrame:
    return read_rows(data_dir).dropna(
        subset=[*CODE_COLUMNS, "crs_dep_time", "distance"]
    )


def features(df: pd.DataFrame, train_df: pd.DataFrame) -> np.ndarray:
    """Compute the seven unscaled features for ``df``, using statistics fitted on ``train_df``."""
    feature_columns = []
    for code_column in CODE_COLUMNS:
        counts = train_df[code_column].value_counts()
        ranked = sorted(
            counts.index, key=lambda value, counts=counts: (-counts[value], value)
        )
        feature_columns.append(
            df[code_column]
            .map({value: index for index, value in enumerate(ranked)})
            .fillna(len(ranked))
        )
    for numeric_column in ("distance", "dep_hour", "fl_month"):
        feature_columns.append(
            df[numeric_column].fillna(
                train_df[numeric_column].quantile(0.5, interpolation="lower")
            )
        )
    feature_columns.append(
        df.origin.map(train_df.groupby("origin").minutes.mean()).fillna(
            train_df.minutes.mean()
        )
    )
    return np.column_stack(feature_columns).astype(float)


class ExactLogistic:
    """Logistic regression fitted to machine precision with Newton's method. The intercept is last in ``weights``."""

    def __init__(self, train_df: pd.DataFrame, balanced: bool = False):
        self._training = train_df
        unscaled = features(train_df, train_df)
        self.deviations = np.where(
            np.ptp(unscaled, axis=0) > 0, unscaled.std(axis=0, ddof=1), 0.0
        )
        design_matrix = self._design(train_df)
        labels = train_df.is_delayed.to_numpy()
        sample_weights = (
            np.where(labels == 1, 1 / labels.mean(), 1 / (1 - labels.mean()))
            if balanced
            else 1.0
        )
        self.weights = np.zeros(design_matrix.shape[1])
        for _ in range(30):
            probs = self._sigmoid(design_matrix)
            hessian = design_matrix.T @ (
                design_matrix * (sample_weights * probs * (1 - probs))[:, None]
            )
            self.weights += np.linalg.pinv(hessian) @ (
                design_matrix.T @ (sample_weights * (labels - probs))
            )

    def probabilities(self, df: pd.DataFrame) -> np.ndarray:
        return self._sigmoid(self._design(df))

    def _design(self, df: pd.DataFrame) -> np.ndarray:
        scaled = features(df, self._training) / np.where(
            self.deviations > 0, self.deviations, np.inf
        )
        return np.column_stack([scaled, np.ones(len(df))])

    def _sigmoid(self, design_matrix: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(design_matrix * self.weights).sum(axis=1)))


def auc(scores: np.ndarray | pd.Series, labels: np.ndarray | pd.Series) -> float:
    is_positive = np.asarray(labels) == 1
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )
