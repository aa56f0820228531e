"""Naive single-machine reference implementations of the models, written from their definitions."""

import functools

import numpy as np
import pandas as pd

from pedalcast.plans import equivalent_sql
from tests.support import run_sql

WEATHER_COLUMNS = [
    "dew_point_temp",
    "temperature",
    "humidity",
    "wind_speed",
    "visibility",
    "solar_radiation",
]
CYCLE_PERIODS = {"hour": 24, "month": 12, "day_of_week": 7}
FLAG_COLUMNS = ["rain_binary", "snow_binary"]


@functools.cache
def samples(data_dir):
    """Return the training and validation sets."""
    split = run_sql(
        data_dir, equivalent_sql.load_statements()["hash_split_table"]
    ).to_pandas()
    return split[split["sample"] == "train"], split[split["sample"] == "validation"]


def counts(df):
    return df["rented_bike_count"].to_numpy(float)


def deviance(y, mu):
    return np.mean(4 * (np.sqrt(y) - np.sqrt(mu)) ** 2 / np.sqrt(mu))


def numeric_features(df):
    features = {
        name: np.asarray(df[name], float) for name in WEATHER_COLUMNS if name in df
    }
    for name, period in CYCLE_PERIODS.items():
        angle = 2 * np.pi * np.asarray(df[name], float) / period
        features[f"{name}_sin"] = np.sin(angle).round(13)
        features[f"{name}_cos"] = np.cos(angle).round(13)
    return features


def design(train, df, linear=True):
    """Build the design matrix for ``df``, with all preprocessing fitted on ``train``."""
    train_features = pd.DataFrame(numeric_features(train))
    median = train_features.median()
    x = pd.DataFrame(numeric_features(df), df.index).fillna(median)
    if linear:
        imputed = train_features.fillna(median)
        x = (x - imputed.mean()) / imputed.std(ddof=0).mask(lambda std: std < 1e-9, 1.0)
    x.loc[:, median.isna()] = 0.0
    indicators = {}
    for name in [name for name in (*FLAG_COLUMNS, "holiday") if name in df]:
        if name in FLAG_COLUMNS and not linear:
            indicators[name] = df[name].astype(float)
        elif levels := sorted(train[name].dropna().unique())[1:]:
            imputed = df[name].fillna(train[name].mode().min())
            indicators |= {
                f"{name}_{level}": (imputed == level) * 1.0 for level in levels
            }
    x = pd.concat([x, pd.DataFrame(indicators, df.index)], axis=1)
    return x.mask(x.abs() < 1e-12, 0.0)


def fit_glm(train, alpha, l1_ratio):
    """Fit the GLM by Fisher scoring with coordinate descent and return the coefficients by term."""
    x = design(train, train).assign(intercept=1.0)
    matrix, y = x.to_numpy(), counts(train)
    penalty = alpha * (x.columns != "intercept")
    beta = np.where(x.columns == "intercept", np.log(y.mean()), 0.0)
    for _ in range(500):
        mu = np.exp(matrix @ beta)
        previous_beta = beta.copy()
        gram = (matrix.T * np.sqrt(mu)) @ matrix / len(y)
        moment = gram @ beta + matrix.T @ ((y - mu) / np.sqrt(mu)) / len(y)
        if alpha == 0:
            beta = np.linalg.pinv(gram) @ moment
        for j in np.tile(np.flatnonzero(gram.diagonal()), 200 if alpha else 0):
            rho = moment[j] - gram[j] @ beta + gram[j, j] * beta[j]
            soft_thresholded = np.sign(rho) * max(abs(rho) - penalty[j] * l1_ratio, 0)
            beta[j] = soft_thresholded / (gram[j, j] + penalty[j] * (1 - l1_ratio))
        if np.abs(beta - previous_beta).max() < 1e-11:
            return pd.Series(beta, x.columns)
    raise AssertionError("the brute-force fit did not converge")


def predict_glm(train, coefficients, df):
    return np.exp(design(train, df).assign(intercept=1.0) @ coefficients).to_numpy()


def fit_boosted_trees(train, validation, settings, thresholds=None):
    """Return each tree's leaf count, smallest leaf size, and training and validation deviance.
    Trees grow leaf-wise. Candidate splits are the midpoints between a leaf's distinct values or,
    if given, each feature's ``thresholds``."""
    x = design(train, pd.concat([train, validation]), linear=False)
    y = np.concatenate([counts(train), counts(validation)])
    n = len(train)
    mu = np.full(len(y), y[:n].mean())
    columns = {name: x[name].to_numpy() for name in thresholds or x}

    def find_best_split(indices):
        best = (1e-10, None)
        train_indices = indices[indices < n]
        for name, values in columns.items():
            order = train_indices[np.argsort(values[train_indices])]
            distinct = np.unique(values[order])
            candidates = (
                np.array(thresholds[name])
                if thresholds
                else (distinct[1:] + distinct[:-1]) / 2
            )
            n_left = np.searchsorted(values[order], candidates, "right")
            has_min_samples = (n_left >= 20) & (len(order) - n_left >= 20)
            candidates = candidates[has_min_samples]
            last_left = n_left[has_min_samples] - 1
            gl = grad[order].cumsum()[last_left]
            hl = hess[order].cumsum()[last_left]
            gr = grad[order].sum() - gl
            hr = hess[order].sum() - hl
            gain = gl**2 / hl + gr**2 / hr - (gl + gr) ** 2 / (hl + hr)
            gain[np.minimum(hl, hr) < settings.min_child_weight] = 0
            if len(gain) and gain.max() > best[0] * (1 + 1e-9):
                best = gain.max(), values[indices] <= candidates[gain.argmax()]
        return *best, indices

    history = [(1, n, deviance(y[:n], mu[:n]), deviance(y[n:], mu[n:]))]
    for _ in range(settings.n_estimators):
        grad, hess = np.sqrt(mu) - y / np.sqrt(mu), (np.sqrt(mu) + y / np.sqrt(mu)) / 2
        leaves = [find_best_split(np.arange(len(y)))]
        while len(leaves) < settings.num_leaves and any(
            leaf[1] is not None for leaf in leaves
        ):
            _, left_mask, indices = leaves.pop(np.argmax([leaf[0] for leaf in leaves]))
            leaves += [
                find_best_split(indices[left_mask]),
                find_best_split(indices[~left_mask]),
            ]
        for _, _, indices in leaves:
            train_indices = indices[indices < n]
            mu[indices] *= np.exp(
                -settings.learning_rate
                * grad[train_indices].sum()
                / hess[train_indices].sum()
            )
        min_leaf_size = min((indices < n).sum() for _, _, indices in leaves)
        history.append(
            (
                len(leaves),
                min_leaf_size,
                deviance(y[:n], mu[:n]),
                deviance(y[n:], mu[n:]),
            )
        )
    return np.array(history)


def load_predictors(data_dir):
    """Load both saved models as functions that map processed rows to predictions."""
    terms = pd.read_parquet(f"{data_dir}/glm_terms.parquet")
    nodes = pd.read_parquet(f"{data_dir}/tree_nodes.parquet")
    nodes = {(node.tree_no, node.node_no): node for node in nodes.itertuples()}

    def make_feature_lookup(df):
        no_holiday = np.where(df.holiday.isna(), np.nan, df.holiday == "No Holiday")
        features = numeric_features(df) | {
            name: df[name].to_numpy(float) for name in FLAG_COLUMNS
        }
        features["holiday_No Holiday"], missing = no_holiday, np.full(len(df), np.nan)
        return lambda name: features.get(name, missing)

    def score_glm(df):
        get_feature = make_feature_lookup(df)
        score = np.zeros(len(df))
        for term in terms.itertuples():
            value = 1.0 if term.feature == "intercept" else get_feature(term.feature)
            imputed = np.nan_to_num(value, nan=term.fill_value)
            score += term.coefficient * (imputed - term.center) / (term.spread or 1)
        return np.exp(score)

    def score_trees(df):
        get_feature = make_feature_lookup(df)

        def traverse(tree_no, node_no):
            node = nodes.get((tree_no, node_no))
            if node is None or node.feature is None:
                return node.leaf_value if node else 0.0
            value = get_feature(node.feature)
            left_mask = np.where(
                np.isnan(value), node.missing_left, value <= node.threshold
            )
            return np.where(
                left_mask,
                traverse(tree_no, 2 * node_no),
                traverse(tree_no, 2 * node_no + 1),
            )

        return np.exp(
            sum(traverse(tree_no, 1) for tree_no in {tree_no for tree_no, _ in nodes})
        )

    return {"glm": score_glm, "trees": score_trees}
