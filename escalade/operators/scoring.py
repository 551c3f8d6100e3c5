"""Scoring with frozen models given as tables.

``score_models`` holds each model's kind and weights (linear models: an
intercept and one weight per input; tree ensembles: an intercept), and
``tree_nodes`` holds the ensembles' nodes.  Both are small, fixed tables;
they are read once on the driver, with a size check, and sent to the tasks
that score.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks receive the model classes and the NumPy scorer by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INTERCEPT = "(intercept)"
MAX_MODEL_ROWS = 200_000


@dataclass
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    leaf_value: float | None
    cover: float


@dataclass
class FrozenModel:
    name: str
    kind: str
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)

    def inputs(self) -> list[str]:
        """Names of the inputs that the model looks at."""
        split = {n.feature for nodes in self.trees.values() for n in nodes.values() if n.feature is not None}
        return sorted(split | set(self.weights))

    def thresholds(self, feature: str) -> np.ndarray:
        """The values at which the trees split on ``feature``, in order."""
        found = {n.threshold for nodes in self.trees.values() for n in nodes.values() if n.feature == feature and n.threshold is not None}
        return np.array(sorted(t for t in found if t == t), dtype=float)

    def summands(self) -> list[FrozenModel]:
        """Models whose mean is this one: the trees of a forest, else the model itself."""
        if self.kind != "forest" or not self.trees:
            return [self]
        return [FrozenModel(self.name, self.kind, self.intercept, {}, {0: tree}) for tree in self.trees.values()]

    def score(self) -> Column:
        """Probability of class 1.

        A linear model is a plain expression.  Trees are walked with NumPy for
        a whole Arrow batch at once: as expressions they outgrow what the JVM compiles.
        """
        if self.kind == "linear":
            z = F.lit(self.intercept)
            for f, w in self.weights.items():
                z = z + F.lit(w) * F.col(f)
            return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        names, model = self.inputs(), self

        @F.pandas_udf("double")
        def walk(*columns: pd.Series) -> pd.Series:
            return pd.Series(predict_numpy(model, np.column_stack([c.to_numpy(float) for c in columns]), names))

        if not names:  # leaves only
            return F.lit(float(predict_numpy(model, np.zeros((1, 0)), names)[0]))
        return walk(*[F.col(c).cast("double") for c in names])


def _tree_arrays(model: FrozenModel, index: dict[str, int]):
    """Each tree as node arrays (feature index, threshold, children, leaf value, leaf flag, depth)."""
    out = []
    for tid in sorted(model.trees):
        nodes = model.trees[tid]
        size = max(max(nodes), *[c for n in nodes.values() for c in (n.left, n.right) if c is not None]) + 1
        feat = np.zeros(size, dtype=np.int64)
        thr = np.zeros(size)
        left = np.arange(size)
        right = np.arange(size)
        value = np.zeros(size)
        leaf = np.ones(size, dtype=bool)
        for nid, n in nodes.items():
            if n.feature is None or n.left is None or n.right is None:
                value[nid] = n.leaf_value or 0.0
            else:
                feat[nid], left[nid], right[nid], leaf[nid] = index[n.feature], n.left, n.right, False
                thr[nid] = n.threshold if n.threshold is not None else np.nan
        depth, frontier = 0, [0]
        while frontier:
            frontier = [c for nid in frontier if not leaf[nid] for c in (left[nid], right[nid])]
            depth += 1
        out.append((feat, thr, left, right, value, leaf, depth))
    return out


def predict_numpy(model: FrozenModel, x: np.ndarray, features: list[str]) -> np.ndarray:
    """Probability of class 1 for a matrix of inputs (columns in ``features`` order).

    The same model as ``FrozenModel.score``, evaluated with NumPy for use
    inside vectorised tasks.
    """
    index = {f: i for i, f in enumerate(features)}
    if model.kind == "linear":
        z = np.full(len(x), model.intercept)
        for f, w in model.weights.items():
            z = z + w * x[:, index[f]]
        return 1.0 / (1.0 + np.exp(-z))
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for feat, thr, left, right, value, leaf, depth in _tree_arrays(model, index):
        cur = np.zeros(len(x), dtype=np.int64)
        for _ in range(depth):
            go_left = x[rows, feat[cur]] <= thr[cur]
            cur = np.where(leaf[cur], cur, np.where(go_left, left[cur], right[cur]))
        total += value[cur]
    if model.kind == "forest":
        return model.intercept + total / max(len(model.trees), 1)
    return 1.0 / (1.0 + np.exp(-(model.intercept + total)))


def load_models(score_models: DataFrame, tree_nodes: DataFrame | None = None) -> dict[str, FrozenModel]:
    """Read the model tables (bounded in size) into model descriptions."""
    rows = score_models.limit(MAX_MODEL_ROWS + 1).collect()
    nodes = tree_nodes.limit(MAX_MODEL_ROWS + 1).collect() if tree_nodes is not None else []
    if len(rows) > MAX_MODEL_ROWS or len(nodes) > MAX_MODEL_ROWS:
        raise ValueError("model tables exceed the size bound")
    models: dict[str, FrozenModel] = {}
    for r in rows:
        m = models.setdefault(r["model_name"], FrozenModel(r["model_name"], r["model_kind"]))
        if r["term"] == INTERCEPT:
            m.intercept = float(r["weight"])
        else:
            m.weights[r["term"]] = float(r["weight"])
    trees: dict[str, dict[int, dict[int, Node]]] = defaultdict(lambda: defaultdict(dict))
    for r in nodes:
        trees[r["model_name"]][r["tree_id"]][r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_child"], r["right_child"], r["leaf_value"], r["cover"] or 0.0)
    for name, t in trees.items():
        if name in models:
            models[name].trees = {k: dict(v) for k, v in t.items()}
    return models


def score_all(encoded: DataFrame, models: dict[str, FrozenModel], key: str = "ticket_id") -> DataFrame:
    """One row per input row and model: ``key, model_name, risk_score``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("model_name"), m.score().alias("risk_score"))
                      for n, m in sorted(models.items())])
    return encoded.select(key, F.inline(pairs))


def score_named(encoded: DataFrame, models: dict[str, FrozenModel], model_col: str = "model_name") -> Column:
    """Score of the model named in ``model_col`` for each row (null for an unknown name)."""
    expr = None
    for n, m in sorted(models.items()):
        expr = (F.when(F.col(model_col) == n, m.score()) if expr is None
                else expr.when(F.col(model_col) == n, m.score()))
    return expr if expr is not None else F.lit(None).cast("double")
