"""Lasso regression from sufficient statistics.

The model minimises sum((y - x.w - b)^2) / (2n) + alpha * sum(|w|) on unscaled features. Its
solution depends on the data only through n, sum(x), sum(y), X'X, X'y and y'y, so one pass
over the rows yields everything every fit needs:

* each task folds its rows into those moments batch by batch, per problem key, repeat and
  fold, so the rows never leave their executor;
* the moments of all tasks are added in steps of bounded size, and the training moments of a
  fold are the total minus the fold's own;
* an exact active-set (feature-sign) solver on the centred Gram matrix solves each fit; a validation error comes
  from the held-out fold's moments without touching the rows again.

This makes the repeated cross-validated search (50 repeats x 10 folds x 100 penalties) a
single Spark job whose shuffled size depends on the number of features, not on the rows.
Columns are shifted by their means before the moments are taken, which keeps the
subtraction in the centring step from losing precision.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playerlens.operators.sums import combined
from playerlens.session import ship_package

# Penalty grid of the search: 100 values, log-spaced from 1e-4 to 1e2.
ALPHA_GRID = tuple(float(10 ** (-4 + 6 * i / 99)) for i in range(100))


HELD_BYTES = 256 << 20    # moments that a task holds before it passes them on
ROWS_A_TASK = 1 << 15     # rows that a task adds up, once there are enough for all cores


@dataclass(frozen=True)
class Centre:
    """Means by which columns are shifted before moments are taken, and the partitions they were read from."""

    x: np.ndarray
    y: float
    partitions: int


def gathered(df: DataFrame) -> DataFrame:
    """`df`, which should be cached, in no more partitions than its rows need.

    Every partition passes on moments of the same size for each repeat and fold, so many small
    partitions would cost more than their rows.
    """
    enough = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_A_TASK))
    return df.coalesce(enough)


def column_means(df: DataFrame, features: Sequence[str], label: str = "label") -> Centre:
    """Means of all features and the label (model-sized)."""
    row = df.withColumn("_part", F.spark_partition_id()).agg(
        *[F.avg(c).alias(c) for c in features], F.avg(label).alias("_y"), F.max("_part").alias("_last")).first()
    return Centre(np.array([row[c] or 0.0 for c in features], dtype=float), float(row["_y"] or 0.0), (row["_last"] or 0) + 1)


def summed_moments(df: DataFrame, features: Sequence[str], centre: Centre, keys: Sequence[str] = (), folds: str | None = None,
                   label: str = "label") -> DataFrame:
    """Moments of every (keys, repeat, fold), in at most `sums.FAN_IN` rows each.

    `folds` names an array column holding one fold id per repeat; without it every row is
    in fold -1 of repeat 0. Each task adds up its batches as they arrive and passes on one row
    per group, the size of the Gram matrix. These are added in steps, so no task grows with the
    number of partitions.
    """
    features, keys = list(features), list(keys)
    cols = keys + ([folds] if folds else []) + features + [label]
    schema = T.StructType([df.schema[k] for k in keys] + [
        T.StructField("repeat", T.IntegerType()), T.StructField("fold", T.IntegerType()),
        T.StructField("part", T.IntegerType()), T.StructField("sums", T.BinaryType())])

    def fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held = TaskContext.get().partitionId(), {}

        def passed_on() -> pd.DataFrame:
            return pd.DataFrame([(*key, part, sums.tobytes()) for key, sums in held.items()], columns=schema.fieldNames())

        for pdf in batches:
            for key_vals, g in pdf.groupby(keys, dropna=False, sort=False) if keys else [((), pdf)]:
                x = g[features].to_numpy(dtype=float).reshape(-1, len(features)) - centre.x
                y = g[label].to_numpy(dtype=float) - centre.y
                ids = np.stack(g[folds].to_numpy()) if folds and len(g) else np.full((len(g), 1), -1)
                for r in range(ids.shape[1]):
                    for f in np.unique(ids[:, r]):
                        own = Moments.of(x[ids[:, r] == f], y[ids[:, r] == f]).packed()
                        key = (*key_vals, r, int(f))
                        held[key] = held[key] + own if key in held else own
            if sum(sums.nbytes for sums in held.values()) > HELD_BYTES:
                yield passed_on()
                held.clear()
        yield passed_on()

    ship_package(df.sparkSession)
    return combined(df.select(*cols).mapInPandas(fold_partition, schema), [*keys, "repeat", "fold"], centre.partitions)


class Moments:
    """Summed moments of one sample in shifted coordinates."""

    def __init__(self, n: float, sx: np.ndarray, sy: float, xtx: np.ndarray, xty: np.ndarray, syy: float):
        self.n, self.sx, self.sy, self.xtx, self.xty, self.syy = n, sx, sy, xtx, xty, syy

    @staticmethod
    def of(x: np.ndarray, y: np.ndarray) -> Moments:
        return Moments(len(y), x.sum(axis=0), float(y.sum()), x.T @ x, x.T @ y, float(y @ y))

    def packed(self) -> np.ndarray:
        """One array, so that samples are put together by adding."""
        return np.concatenate([[self.n, self.sy, self.syy], self.sx, self.xty, self.xtx.ravel()])

    @staticmethod
    def from_rows(pdf: pd.DataFrame, p: int) -> Moments:
        """Sum over rows of `summed_moments`."""
        sums = np.sum([np.frombuffer(value) for value in pdf["sums"]], axis=0)
        return Moments(sums[0], sums[3:3 + p], sums[1], sums[3 + 2 * p:].reshape(p, p), sums[3 + p:3 + 2 * p], sums[2])

    def __sub__(self, o: Moments) -> Moments:
        return Moments(self.n - o.n, self.sx - o.sx, self.sy - o.sy, self.xtx - o.xtx, self.xty - o.xty,
                       self.syy - o.syy)

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Covariance C, cross-covariance c, feature means and label mean."""
        mu = self.sx / self.n
        ybar = self.sy / self.n
        cov = self.xtx / self.n - np.outer(mu, mu)
        cross = self.xty / self.n - mu * ybar
        return cov, cross, mu, ybar

    def sse(self, w: np.ndarray, b: float) -> float:
        """Sum of squared errors of (w, b) on this sample."""
        return float(self.syy - 2 * w @ self.xty - 2 * b * self.sy + w @ self.xtx @ w
                     + 2 * b * (w @ self.sx) + self.n * b * b)


# Ridge added to the unit-diagonal Gram matrix. Collinear features (or fewer rows than
# features) make the plain problem singular; this keeps every support system positive
# definite and changes the objective by at most RIDGE / 2 * |v|^2, far below 1e-6 of it.
RIDGE = 1e-9


def _standardised(cov: np.ndarray, cross: np.ndarray):
    """Unit-diagonal form of one problem; a column without variance is marked dead."""
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    live = scale > 1e-12 * max(1.0, float(scale.max(initial=0.0)))
    inv = np.where(live, 1.0 / np.where(live, scale, 1.0), 0.0)
    corr = cov * inv[:, None] * inv[None, :] + RIDGE * np.eye(len(inv))
    return corr, cross * inv, inv, live


def _objective(corr: np.ndarray, target: np.ndarray, lam: np.ndarray, v: np.ndarray) -> float:
    nz = v != 0
    return float(0.5 * v @ corr @ v - target @ v + np.sum(lam[nz] * np.abs(v[nz])))


def _active_set_solve(corr: np.ndarray, target: np.ndarray, lam: np.ndarray, v: np.ndarray,
                      max_iter: int) -> tuple[np.ndarray, bool]:
    """Exact minimiser of 1/2 v'Rv - t'v + sum(lam |v|) by feature-sign search from `v`.

    Each step solves the linear system of the current support and signs, then moves to the
    point of lowest objective on the segment towards that solution (stopping where a weight
    crosses zero). Zero weights whose gradient exceeds their threshold join the support one
    at a time. Returns the weights and whether the optimality conditions hold.
    """
    v = v.copy()
    theta = np.sign(v)
    tol = 1e-11 * max(1.0, float(np.abs(target).max(initial=0.0)))
    for _ in range(max_iter):
        g = target - corr @ v
        act = np.flatnonzero(theta)
        if act.size:
            resid = g[act] - lam[act] * theta[act]
            if np.abs(resid).max() > tol:
                sub = corr[np.ix_(act, act)]
                rhs = target[act] - lam[act] * theta[act]
                sol = np.linalg.solve(sub, rhs)
                cur = v[act]
                step = sol - cur
                if np.all(np.sign(sol) == theta[act]):
                    v[act] = sol
                else:
                    with np.errstate(divide="ignore", invalid="ignore"):
                        cross_at = np.where(step != 0, -cur / step, np.inf)
                    stops = sorted({float(s) for s in cross_at if 0.0 < s < 1.0}) + [1.0]
                    best, best_v = np.inf, None
                    for s in stops:
                        cand = v.copy()
                        moved = cur + s * step
                        moved[np.abs(cross_at - s) <= 1e-15] = 0.0
                        cand[act] = moved
                        val = _objective(corr, target, lam, cand)
                        if val < best:
                            best, best_v = val, cand
                    v = best_v
                theta = np.sign(v)
                continue
        viol = np.where(theta == 0, np.abs(g) - lam, -np.inf)
        j = int(np.argmax(viol))
        if viol[j] <= tol:
            return v, True
        theta[j] = np.sign(g[j])
    return v, False


def _cd_polish(corr, target, lam, v, sweeps: int = 20000, tol: float = 1e-13) -> np.ndarray:
    """Cyclic coordinate descent from `v`; the fallback where the active-set steps stall."""
    g = target - corr @ v
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(len(v)):
            z = g[j] + v[j]
            new = np.sign(z) * max(abs(z) - lam[j], 0.0)
            d = new - v[j]
            if d:
                g -= d * corr[:, j]
                v[j] = new
                biggest = max(biggest, abs(d))
        if biggest <= tol * max(1.0, float(np.abs(v).max(initial=0.0))):
            break
    return v


def lasso_path(cov: np.ndarray, cross: np.ndarray, alphas: Sequence[float]) -> np.ndarray:
    """Exact weights of min 1/2 w'Cw - c'w + alpha |w|_1 along a path of penalties.

    cov: (B, p, p) covariances, cross: (B, p), one problem per leading index. Penalties are
    solved in the given order, each warm-started from the previous one (largest first is
    fastest). A column without variance keeps weight 0. Returns (len(alphas), B, p).
    """
    cov = np.asarray(cov, dtype=float)
    cross = np.asarray(cross, dtype=float)
    bsz, p, _ = cov.shape
    path = np.zeros((len(alphas), bsz, p))
    for b in range(bsz):
        corr, target, inv, live = _standardised(cov[b], cross[b])
        v = np.zeros(p)
        for a_i, alpha in enumerate(alphas):
            lam = np.where(live, alpha * inv, np.inf)
            v, ok = _active_set_solve(corr, target, lam, v, max_iter=20 * p + 100)
            if not ok:
                v = _cd_polish(corr, target, lam, v)
            path[a_i, b] = v * inv
    return path


def fit_from_moments(m: Moments, alpha: float,
                     centre: Centre | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept in original units for one sample."""
    cov, cross, mu, ybar = m.centred()
    w = lasso_path(cov[None], cross[None], [alpha])[0, 0]
    b = ybar - mu @ w
    if centre is not None:
        b = b - centre.x @ w + centre.y
    return w, float(b)


def cv_path_errors(total: Moments, folds: dict[int, Moments], alphas: Sequence[float]) -> np.ndarray:
    """Mean squared validation error of each fold (rows) at each alpha (columns)."""
    ids = sorted(folds)
    trains = [total - folds[f] for f in ids]
    parts = [t.centred() for t in trains]
    cov = np.stack([q[0] for q in parts])
    cross = np.stack([q[1] for q in parts])
    path = lasso_path(cov, cross, alphas)
    errors = np.zeros((len(ids), len(alphas)))
    for i, f in enumerate(ids):
        mu, ybar = parts[i][2], parts[i][3]
        for a in range(len(alphas)):
            w = path[a, i]
            b = ybar - mu @ w
            errors[i, a] = folds[f].sse(w, b) / max(folds[f].n, 1.0)
    return errors


def search_alpha(moments: DataFrame, keys: Sequence[str], p: int, alphas: Sequence[float] = ALPHA_GRID) -> DataFrame:
    """Best alpha of every (keys, repeat): the grid value with the lowest mean fold error.

    Penalties are visited from the largest down; on equal error the larger penalty wins.
    """
    keys = list(keys)
    descending = sorted(alphas, reverse=True)
    schema = T.StructType([moments.schema[k] for k in keys] + [
        T.StructField("repeat", T.IntegerType()), T.StructField("best_alpha", T.DoubleType()),
        T.StructField("cv_mse", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        folds = {int(f): Moments.from_rows(g, p) for f, g in pdf.groupby("fold")}
        total = Moments.from_rows(pdf, p)
        errors = cv_path_errors(total, folds, descending)
        mean = errors.mean(axis=0)
        best = int(np.argmin(mean))
        row = {k: pdf[k].iloc[0] for k in keys}
        row.update(repeat=int(pdf["repeat"].iloc[0]), best_alpha=float(descending[best]), cv_mse=float(mean[best]))
        return pd.DataFrame([row], columns=schema.fieldNames())

    return moments.groupBy(*keys, "repeat").applyInPandas(solve, schema)


def fit_coefficients(moments: DataFrame, keys: Sequence[str], features: Sequence[str],
                     alpha: float | str, centre: Centre | None = None,
                     by_fold: bool = False) -> DataFrame:
    """Intercept and weights per (keys[, held-out fold]) as rows (feature, coefficient).

    With by_fold, each fold's model is fitted on all other folds of its group. `alpha` is a
    number or the name of a column of `moments` holding each group's penalty.
    """
    keys = list(keys)
    features = list(features)
    p = len(features)
    fields = [moments.schema[k] for k in keys]
    if by_fold:
        fields.append(T.StructField("fold", T.IntegerType()))
    schema = T.StructType(fields + [T.StructField("feature", T.StringType()),
                                    T.StructField("coefficient", T.DoubleType())])

    def rows_for(head: dict, w: np.ndarray, b: float) -> list[dict]:
        out = [{**head, "feature": "intercept", "coefficient": b}]
        out += [{**head, "feature": f, "coefficient": float(v)} for f, v in zip(features, w)]
        return out

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        a = float(pdf[alpha].iloc[0]) if isinstance(alpha, str) else float(alpha)
        head = {k: pdf[k].iloc[0] for k in keys}
        out: list[dict] = []
        total = Moments.from_rows(pdf, p)
        if by_fold:
            for f, g in pdf.groupby("fold"):
                w, b = fit_from_moments(total - Moments.from_rows(g, p), a, centre)
                out += rows_for({**head, "fold": int(f)}, w, b)
        else:
            w, b = fit_from_moments(total, a, centre)
            out += rows_for(head, w, b)
        return pd.DataFrame(out, columns=schema.fieldNames())

    grouped = moments.groupBy(*keys) if keys else moments.groupBy(F.lit(0).alias("_all"))
    if not keys:
        return moments.withColumn("_all", F.lit(0)).groupBy("_all").applyInPandas(solve, schema)
    return grouped.applyInPandas(solve, schema)


def linear_prediction(coefficients: dict[str, float]) -> Column:
    """intercept + sum(w * x) as a column expression (coefficients are model-sized)."""
    expr = F.lit(float(coefficients.get("intercept", 0.0)))
    for name, w in coefficients.items():
        if name != "intercept" and w != 0.0:
            expr = expr + F.lit(float(w)) * F.col(name)
    return expr


def objective(x: np.ndarray, y: np.ndarray, w: np.ndarray, b: float, alpha: float) -> float:
    """The Lasso objective on rows held in memory (for checks on small samples)."""
    r = y - x @ w - b
    return float(r @ r / (2 * len(y)) + alpha * np.abs(w).sum())
