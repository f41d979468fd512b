"""Row-level pandas and NumPy reference implementations of the model jobs, for small tables."""

import csv
import hashlib
import math
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pandas as pd

LINEAR_SETS = {
    1: ["cpa", "visits"],
    2: ["cpa", "age"],
    3: ["cpa", "visits", "city", "state", "age"],
    4: ["cpa", "visits", "age", "state"],
}
SPEND_SETS = {
    1: ["spend", "visitsorganic", "city"],
    2: ["spend", "visitsorganic"],
    3: ["spend", "visitsorganic", "state", "city"],
    4: ["spend", "visitsorganic", "state"],
}
LINEAR_PENALTIES = [0.0, 0.025, 0.05, 0.075, 0.1, 0.2, 0.3]
SPEND_PENALTIES = [0.3, 0.5, 0.7, 0.8, 0.9]
_NUMERIC = "applications applicationspaid cpa visits visitsorganic age num_sources spend".split()


def number(text: str | None) -> float:
    if text is None or set(text) - set("0123456789+-.eE "):
        return math.nan
    try:
        return float(text) if math.isfinite(float(text)) else math.nan
    except ValueError:
        return math.nan


def draw(jobid: str | None, clientid: str | None) -> int:
    return int(
        hashlib.md5(f"42|{jobid or ''}|{clientid or ''}".encode()).hexdigest()[:8], 16
    )


def history(data_dir: str, table: str, complete: Sequence[str] = ()) -> pd.DataFrame:
    """Load labelled rows with ``y``, ``draw`` and ``train``; impute measures not in ``complete``."""
    ads = pd.read_parquet(f"{data_dir}/{table}.parquet")
    numeric_cols = [name for name in ads if name in _NUMERIC]
    ads[numeric_cols] = ads[numeric_cols].map(number)
    ads["y"] = ads["applications" if table == "paid_history" else "applicationspaid"]
    ads["draw"] = list(map(draw, ads.jobid, ads.clientid))
    ads["train"] = ads.draw % 100 < 70
    return ads.dropna(subset=["y", *complete]).fillna(
        dict.fromkeys(numeric_cols, 99999.0)
    )


def encode_frequency_ranks(
    ads: pd.DataFrame, learn_from: pd.DataFrame | None = None
) -> pd.DataFrame:
    """Encode state and city as frequency ranks."""
    columns = {}
    for name in ("state", "city"):
        counts = Counter((ads if learn_from is None else learn_from)[name].dropna())
        ordered = sorted((-count, value) for value, count in counts.items())
        ranks = {value: rank for rank, (_, value) in enumerate(ordered)}
        columns[name] = [float(ranks.get(value, len(ranks))) for value in ads[name]]
    return ads.assign(**columns)


def read_csv_records(
    data_dir: str, table: str, n_columns: int, skip_header: bool = False
) -> list[list]:
    lines = pd.read_parquet(f"{data_dir}/{table}.parquet")
    lines = lines[lines.line_no > int(skip_header)].line
    records = (
        next(csv.reader([line])) + [""] * n_columns for line in lines if line.strip()
    )
    return [[field or None for field in record[:n_columns]] for record in records]


def read_learner_rows(data_dir: str, table: str) -> pd.DataFrame:
    rows = [
        list(map(number, record)) for record in read_csv_records(data_dir, table, 4)
    ]
    return pd.DataFrame(rows, columns=["y", "spend", "visits_organic", "age"])


def fit(ads: pd.DataFrame, features: Sequence[str], penalty: float = 0.0) -> pd.Series:
    """Fit ridge regression by least squares on data augmented with one penalty row per feature."""
    x = ads[list(features)].to_numpy(float)
    y = ads.y.to_numpy()
    scale = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    penalty_rows = math.sqrt(penalty / y.std()) * np.eye(len(features))
    design = np.vstack([(x - x.mean(axis=0)) / scale / math.sqrt(len(y)), penalty_rows])
    target = np.concatenate(
        [(y - y.mean()) / math.sqrt(len(y)), np.zeros(len(features))]
    )
    coefs = np.linalg.lstsq(design, target)[0] / scale
    return pd.Series(
        [y.mean() - x.mean(axis=0) @ coefs, *coefs], ["intercept", *features]
    )


def predict(model: pd.Series, ads: pd.DataFrame) -> pd.Series:
    return ads[model.index[1:]] @ model.iloc[1:] + model.intercept


def round_half_up_to_count(values: pd.Series) -> pd.Series:
    return np.floor(values + 0.5).clip(lower=0)


def rmse(model: pd.Series, ads: pd.DataFrame) -> float:
    return math.sqrt(((predict(model, ads) - ads.y) ** 2).mean())


def mae(model: pd.Series, ads: pd.DataFrame) -> float:
    return (predict(model, ads) - ads.y).abs().mean()


def r2(model: pd.Series, ads: pd.DataFrame) -> float:
    return 1 - rmse(model, ads) ** 2 / ads.y.var(ddof=0)


def folds(ads: pd.DataFrame, n_folds: int) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    fold = ads.draw // 100 % n_folds
    return [
        (ads[fold != held_out], ads[fold == held_out]) for held_out in range(n_folds)
    ]


def grid(
    ads: pd.DataFrame,
    feature_sets: dict,
    penalties: list[float],
    n_folds: int,
    metric=rmse,
) -> dict:
    return {
        (feature_set_id, penalty): np.mean(
            [
                metric(fit(train, features, penalty), validation)
                for train, validation in folds(ads, n_folds)
            ]
        )
        for feature_set_id, features in feature_sets.items()
        for penalty in penalties
    }


def to_row_tuples(df: pd.DataFrame) -> list[tuple]:
    return list(
        df.astype(object).where(df.notna(), None).itertuples(index=False, name=None)
    )
