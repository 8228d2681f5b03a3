"""Sizes of the tree ensembles, reports of their predictions, and the penalised logistic fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TreeParams:
    """Size of a tree ensemble."""

    trees: int
    depth: int
    rate: float = 0.05
    seed: int = 42


# Ensemble sizes: forests of 200 trees of depth 15; boosting 200 rounds of depth 12 (regression)
# or 15 (classification) at learning rate 0.05; seed 42.
FOREST = TreeParams(200, 15)
BOOSTED_REGRESSION = TreeParams(200, 12)
BOOSTED_CLASSIFICATION = TreeParams(200, 15)


def r2_score(pred: DataFrame, actual: str = "actual", predicted: str = "prediction") -> DataFrame:
    """n, mse and R² from (actual, prediction) rows; one row."""
    m = pred.agg(F.avg(actual).alias("_mean")).first()["_mean"]
    return pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(F.col(actual) - F.col(predicted), 2)).alias("mse"),
        (F.lit(1.0) - F.sum(F.pow(F.col(actual) - F.col(predicted), 2))
         / F.sum(F.pow(F.col(actual) - F.lit(m), 2))).alias("r2"),
    )


def class_report(pred: DataFrame, keys: list[str], label: str = "label", predicted: str = "predicted") -> DataFrame:
    """Per class precision, recall, f1, support; macro and weighted means; accuracy (undefined ratios 0)."""
    c = pred.groupBy(*keys).agg(
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(p, r):
        return F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))

    p1, r1 = ratio(F.col("tp"), F.col("tp") + F.col("fp")), ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    p0, r0 = ratio(F.col("tn"), F.col("tn") + F.col("fn")), ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = s0 + s1
    acc = ratio(F.col("tp") + F.col("tn"), n)
    def wavg(a, b):
        return ratio(a * s0 + b * s1, n)

    def row(kind, precision, recall, f1_score, support):
        return F.struct(F.lit(kind).alias("row_kind"), precision.alias("precision"), recall.alias("recall"),
                        f1_score.alias("f1"), support.cast("bigint").alias("support"))

    rows = F.array(
        row("0", p0, r0, f1(p0, r0), s0),
        row("1", p1, r1, f1(p1, r1), s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1(p0, r0) + f1(p1, r1)) / 2, n),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1(p0, r0), f1(p1, r1)), n),
        row("accuracy", acc, acc, acc, n),
    )
    return c.select(*keys, F.explode(rows).alias("r")).select(
        *keys, "r.row_kind", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))


def pattern_counts(rows: DataFrame, label: str, binary: list[str], categorical: list[str]) -> DataFrame:
    """Rows collapsed to (feature values, label) with their count in ``_w``.

    Binary and categorical inputs take few values, so the result has at most the product of their
    vocabulary sizes times two rows however many trips go in; the aggregation combines map-side.
    """
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("Unknown")).alias(c) for c in categorical]
    return rows.groupBy(F.col(label).cast("double").alias("_label"), *[F.col(b).cast("double").alias(b) for b in binary],
                        *cats).agg(F.count(F.lit(1)).cast("double").alias("_w"))


def _newton_terms(w):
    """mapInPandas function: per partition, the weighted logistic loss, gradient and Hessian at ``w``."""
    import numpy as np
    import pandas as pd

    def run(batches):
        k = len(w)
        obj, grad, hess = 0.0, np.zeros(k), np.zeros((k, k))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["_x"].to_numpy())
            y, wt = pdf["_label"].to_numpy(), pdf["_w"].to_numpy()
            eta = x @ w
            prob = 1.0 / (1.0 + np.exp(-eta))
            obj += float(np.sum(wt * (np.logaddexp(0.0, eta) - y * eta)))
            grad += x.T @ (wt * (prob - y))
            hess += (x * (wt * prob * (1.0 - prob))[:, None]).T @ x
        yield pd.DataFrame({"obj": [obj], "grad": [grad.tolist()], "hess": [hess.ravel().tolist()]})

    return run


def penalised_logistic(rows: DataFrame, label: str, binary: list[str], categorical: list[str],
                       max_steps: int = 100, tol: float = 1e-10) -> DataFrame | None:
    """Logistic regression minimising 0.5*|w|^2 + the summed logistic loss, intercept penalised alike.

    Features are the ``binary`` columns as they are and one 0/1 indicator per observed value of each
    ``categorical`` column (none dropped), named ``<column>_<value>``; the intercept is an all-ones
    feature. The objective is strictly convex, so its minimiser is unique.

    The fit runs on the pattern counts of :func:`pattern_counts` (the only pass over the trips), with
    the counts as weights, which gives the row-level objective exactly. Each damped Newton step is
    one pass over that small table: every partition returns its loss, gradient and Hessian, which
    the driver adds up (as a tree aggregate would) before solving the (features x features) system.
    Returns ``(feature, coefficient)`` rows without the intercept, or ``None`` when the label takes
    fewer than two values.
    """
    import numpy as np

    patterns = pattern_counts(rows, label, binary, categorical).persist()
    try:
        if patterns.select("_label").distinct().count() < 2:
            return None
        vocab = {c: sorted(r[c] for r in patterns.select(c).distinct().collect()) for c in categorical}
        names = list(binary) + [f"{c}_{v}" for c in categorical for v in vocab[c]]
        feats = [F.col(b) for b in binary] + [
            (F.col(c) == F.lit(v)).cast("double") for c in categorical for v in vocab[c]] + [F.lit(1.0)]
        x = patterns.select("_label", "_w", F.array(*feats).alias("_x")).persist()
        k = len(feats)

        def evaluate(w):
            parts = x.mapInPandas(_newton_terms(w), "obj double, grad array<double>, hess array<double>").collect()
            obj = sum(p["obj"] for p in parts) + 0.5 * float(w @ w)
            grad = np.sum([p["grad"] for p in parts], axis=0) + w
            hess = np.sum([p["hess"] for p in parts], axis=0).reshape(k, k) + np.eye(k)
            return obj, grad, hess

        w = np.zeros(k)
        obj, grad, hess = evaluate(w)
        for _ in range(max_steps):
            step = np.linalg.solve(hess, grad)
            scale = 1.0
            while True:
                cand = w - scale * step
                c_obj, c_grad, c_hess = evaluate(cand)
                if c_obj <= obj + 1e-12 * abs(obj) or scale < 1e-6:
                    break
                scale /= 2
            w, obj, grad, hess = cand, c_obj, c_grad, c_hess
            if np.max(np.abs(scale * step)) < tol:
                break
        else:
            raise RuntimeError(f"the logistic fit did not converge in {max_steps} steps")
        x.unpersist()
    finally:
        patterns.unpersist()
    return rows.sparkSession.createDataFrame([(n, float(v)) for n, v in zip(names, w[:len(names)])],
                                             "feature string, coefficient double")
