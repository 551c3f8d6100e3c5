"""Per-ticket attributions of model outputs to the twelve inputs, and their summaries.

* Tree ensembles: exact path-dependent Shapley values (Lundberg, Erion and
  Lee, 2018), computed leaf by leaf in closed form inside ``mapInPandas``
  with NumPy over Arrow batches; the ensemble description is small and
  shipped with the task.
* Linear models: weight x (value - background mean), in log-odds.
* Any model: exact Shapley values over all coalitions against a small
  background set, generated per row (no join) and summed with map-side
  partial aggregation.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from escalade.operators.encoding import MODEL_FEATURES
from escalade.operators.scoring import FrozenModel

# Tasks receive this module's functions by value, so executors need not have
# the package installed to run the batch code.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ATTRIBUTION_SCHEMA = "ticket_id long, model_name string, feature string, shap_value double"
INTEGER_FEATURES = ("num_transfers", "num_msgs_first_2h", "experience_years")


def spread(df: DataFrame, key: str = "ticket_id") -> DataFrame:
    """Spread rows over at least as many partitions as the cluster has cores.

    The Python stages here are compute-bound per row; small inputs would
    otherwise be coalesced into one task.  Large inputs keep their own,
    larger partition count.
    """
    n = max(df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(n, key)


# -- trees -------------------------------------------------------------------
def leaf_paths(model: FrozenModel, features: Sequence[str] = MODEL_FEATURES):
    """Per leaf: output value and, per feature on its path, the cover product and the conditions.

    Boosted leaves keep their value (log-odds); forest leaves are divided by
    the number of trees, so the ensemble output is their sum.
    """
    index = {f: i for i, f in enumerate(features)}
    scale = 1.0 / len(model.trees) if model.kind == "forest" and model.trees else 1.0
    paths = []
    for tid in sorted(model.trees):
        nodes = model.trees[tid]
        stack = [(0, {})]
        while stack:
            nid, conds = stack.pop()
            n = nodes.get(nid)
            if n is None or n.feature is None or n.left is None or n.right is None:
                feats = [(index[f], z, c) for f, (z, c) in conds.items()]
                paths.append((((n.leaf_value if n else 0.0) or 0.0) * scale, feats))
                continue
            for child, left in ((n.left, True), (n.right, False)):
                child_cover = nodes[child].cover if child in nodes else 0.0
                ratio = child_cover / n.cover if n.cover else 0.0
                z, c = conds.get(n.feature, (1.0, []))
                new = dict(conds)
                thr = float(n.threshold) if n.threshold is not None else float("nan")
                new[n.feature] = (z * ratio, c + [(thr, left)])
                stack.append((child, new))
    return paths


def tree_shap_batch(x: np.ndarray, paths) -> tuple[np.ndarray, float]:
    """Shapley values (rows x features) and the base value for one ensemble.

    For a leaf of value v with distinct path features j, cover products z_j
    and indicators o_j (the row meets all of j's conditions), feature i gets
    ``v (o_i - z_i) * integral_0^1 prod_{j != i} (z_j + t (o_j - z_j)) dt``;
    Gauss-Legendre quadrature with enough points is exact for that polynomial.
    """
    n, d = x.shape
    phi = np.zeros((n, d))
    base = 0.0
    depth = max((len(f) for _, f in paths), default=1)
    nodes, weights = np.polynomial.legendre.leggauss(max(1, math.ceil(depth / 2)))
    ts, ws = (nodes + 1.0) / 2.0, weights / 2.0
    for v, feats in paths:
        if not feats:
            base += v
            continue
        zs = np.array([z for _, z, _ in feats])
        base += v * float(np.prod(zs))
        o = np.ones((len(feats), n))
        for k, (_, _, conds) in enumerate(feats):
            col = x[:, feats[k][0]]
            for thr, left in conds:
                o[k] *= (col <= thr) if left else ~(col <= thr)
        # factors[q, k, row] = z_k + t_q (o_k - z_k)
        factors = zs[None, :, None] + ts[:, None, None] * (o[None, :, :] - zs[None, :, None])
        for k, (fi, z, _) in enumerate(feats):
            others = np.prod(np.delete(factors, k, axis=1), axis=1) if len(feats) > 1 else np.ones((len(ts), n))
            phi[:, fi] += v * (o[k] - z) * (ws[:, None] * others).sum(axis=0)
    return phi, base


def tree_attributions(encoded: DataFrame, models: dict[str, FrozenModel],
                      features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Long table ``ticket_id, model_name, feature, shap_value`` for each tree ensemble."""
    prepared = {name: leaf_paths(m, features) for name, m in models.items() if m.trees}
    feats = list(features)

    def run(batches):
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            for name, paths in prepared.items():
                phi, _ = tree_shap_batch(x, paths)
                yield pd.DataFrame({
                    "ticket_id": np.repeat(pdf["ticket_id"].to_numpy(), len(feats)),
                    "model_name": name,
                    "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                    "shap_value": phi.reshape(-1),
                })

    return spread(encoded.select("ticket_id", *feats)).mapInPandas(run, ATTRIBUTION_SCHEMA)


def tree_base_values(models: dict[str, FrozenModel], features: Sequence[str] = MODEL_FEATURES) -> dict[str, float]:
    """Expected ensemble output under the training covers (intercept excluded)."""
    return {name: tree_shap_batch(np.zeros((1, len(features))), leaf_paths(m, features))[1]
            for name, m in models.items() if m.trees}


# -- linear -------------------------------------------------------------------
def linear_attributions(encoded: DataFrame, background: DataFrame, model: FrozenModel,
                        features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """weight x (value - background mean) per feature, in log-odds."""
    means = background.agg(*[F.avg(f).alias(f) for f in features]).first()
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"),
                               (F.lit(model.weights.get(f, 0.0)) * (F.col(f) - F.lit(means[f] or 0.0)))
                               .alias("shap_value")) for f in features])
    return encoded.select("ticket_id", F.lit(model.name).alias("model_name"), F.inline(pairs))


def explain_by_named_model(rows: DataFrame, models: dict[str, FrozenModel], means: dict[str, float], n: int = 3,
                           key: str = "request_id", features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """The ``n`` inputs that moved each row's score most, under the model that its ``model_name`` names.

    Trees get their path-dependent Shapley values, linear models the weighted
    distance from ``means``.  Returns ``key, rank, model_name, feature,
    feature_value, shap_value, contribution``, largest magnitude first, ties
    to the later input.  Values depend on the inputs and the model alone.
    """
    feats = list(features)
    paths = {name: leaf_paths(m, feats) for name, m in models.items() if m.trees}
    weights = {name: np.array([m.weights.get(f, 0.0) for f in feats]) for name, m in models.items()}
    center = np.array([means.get(f) or 0.0 for f in feats])

    def run(batches):
        for pdf in batches:
            for name, mine in pdf.groupby("model_name"):
                x = mine[feats].to_numpy(dtype=float)
                phi = tree_shap_batch(x, paths[name])[0] if name in paths else weights[name] * (x - center)
                # A stable sort of the reversed inputs leaves the later one first where magnitudes are equal.
                top = len(feats) - 1 - np.argsort(-np.abs(phi[:, ::-1]), axis=1, kind="stable")[:, :n]
                shap = np.take_along_axis(phi, top, axis=1).ravel()
                yield pd.DataFrame({
                    key: np.repeat(mine[key].to_numpy(), top.shape[1]),
                    "rank": np.tile(np.arange(1, top.shape[1] + 1, dtype=np.int32), len(mine)),
                    "model_name": name,
                    "feature": np.array(feats, dtype=object)[top.ravel()],
                    "feature_value": np.take_along_axis(x, top, axis=1).ravel(),
                    "shap_value": shap,
                    "contribution": np.where(shap > 0, "increases", "decreases"),
                })

    schema = f"{key} long, rank int, model_name string, feature string, feature_value double, shap_value double, contribution string"
    return spread(rows.select(key, "model_name", *feats), key).mapInPandas(run, schema)


# -- model-agnostic -------------------------------------------------------------
def shapley_weights(d: int) -> list[float]:
    """w(s) = s! (d - s - 1)! / d! for coalition sizes s = 0 .. d - 1."""
    return [math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)]


def coalition_matrix(d: int) -> tuple[np.ndarray, np.ndarray]:
    """All 2^d coalitions as a 0/1 mask, and the d x 2^d Shapley weights over their values.

    phi_i = sum_S coef_i(S) v(S), with coef_i(S) = w(|S| - 1) if i is in S
    and -w(|S|) otherwise.
    """
    s = np.arange(1 << d)
    mask = ((s[:, None] >> np.arange(d)[None, :]) & 1).astype(bool)
    size = mask.sum(axis=1)
    w = np.array(shapley_weights(d) + [0.0])
    coef = np.where(mask.T, w[np.maximum(size - 1, 0)][None, :], -w[size][None, :])
    return mask, coef


def once_per_cell(xs: np.ndarray, cuts: Sequence[np.ndarray], values, known: dict, remembered: int) -> np.ndarray:
    """``values(xs)``, worked out for one row of each cell between the ``cuts`` of its columns.

    ``known`` holds the values of up to ``remembered`` cells from call to call.
    """
    # An input goes left where it is at most the threshold; NaN never does.
    cells = np.column_stack([np.searchsorted(c, xs[:, k]) for k, c in enumerate(cuts)]).astype(np.int32)
    _, first, place = np.unique(cells.view(f"V{cells.itemsize * len(cuts)}").ravel(), return_index=True, return_inverse=True)
    keys = [cells[i].tobytes() for i in first]
    new = [j for j, key in enumerate(keys) if key not in known]
    found = dict(zip((keys[j] for j in new), values(xs[first[new]]))) if new else {}
    out = np.array([found[key] if key in found else known[key] for key in keys])[place]
    if len(known) + len(found) <= remembered:
        known.update(found)
    return out


def agnostic_attributions(encoded: DataFrame, background: Sequence[dict], model: FrozenModel,
                          features: Sequence[str] = MODEL_FEATURES, inputs_per_call: int = 200_000,
                          remembered: int = 100_000) -> DataFrame:
    """Exact Shapley values of the model's probability against a background set.

    v(S) is the mean probability over background rows b of the row's values
    on S and b's elsewhere.  The model is used only through its predictions:
    each task builds the masked inputs of a few rows at a time (all
    coalitions x background rows), predicts them in one vectorised call and
    combines the values with the Shapley weights.  Where a model is the mean
    of others, so are its Shapley values; an input that a model doesn't look
    at has the value 0 and needs no coalitions.  Rows that a model can't tell
    apart, as their inputs lie between the same thresholds, share their values:
    a task works them out once and keeps up to ``remembered`` of them per model.
    """
    from escalade.operators.scoring import predict_numpy

    feats = list(features)
    d, nb = len(feats), len(background)
    if nb == 0:
        raise ValueError("empty background")
    bg = np.array([[float(b[f]) for f in feats] for b in background])
    models = model.summands()
    used = [[i for i, f in enumerate(feats) if f in m.inputs()] for m in models]
    cuts = [[m.thresholds(feats[i]) for i in own] if m.trees else None for m, own in zip(models, used)]
    coalitions = {n: coalition_matrix(n) for n in {len(u) for u in used}}

    def values(m, own, xs):
        """Shapley values of rows ``xs``, which hold the inputs ``own``."""
        mask, coef = coalitions[len(own)]
        step, phi = max(1, inputs_per_call // (len(mask) * nb)), np.zeros(xs.shape)
        for i in range(0, len(xs), step):
            part = xs[i:i + step]
            # (rows, coalitions, background, features)
            grid = np.where(mask[None, :, None, :], part[:, None, None, :], bg[None, None, :, own])
            p = predict_numpy(m, grid.reshape(-1, len(own)), [feats[f] for f in own]).reshape(len(part), len(mask), nb)
            phi[i:i + step] = p.mean(axis=2) @ coef.T
        return phi

    def run(batches):
        seen = [{} for _ in models]
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            phi = np.zeros((len(x), d))
            for m, own, cut, known in zip(models, used, cuts, seen):
                if not own or not len(x):
                    continue
                xs = x[:, own]
                if cut is None:
                    phi[:, own] += values(m, own, xs) / len(models)
                    continue
                phi[:, own] += once_per_cell(xs, cut, lambda few: values(m, own, few), known, remembered) / len(models)
            yield pd.DataFrame({"ticket_id": np.repeat(pdf["ticket_id"].to_numpy(), d),
                                "feature": np.tile(np.array(feats, dtype=object), len(pdf)),
                                "shap_value": phi.reshape(-1)})

    return spread(encoded.select("ticket_id", *feats)).mapInPandas(
        run, "ticket_id long, feature string, shap_value double")


# -- fallback and summaries -----------------------------------------------------
def importance_vector(model: FrozenModel, features: Sequence[str] = MODEL_FEATURES) -> tuple[list[float], str]:
    """Global importance: split cover share (trees), absolute weight (linear), else uniform."""
    if model.trees:
        per, total = dict.fromkeys(features, 0.0), 0.0
        for nodes in model.trees.values():
            for n in nodes.values():
                if n.feature is not None and n.left is not None:
                    per[n.feature] = per.get(n.feature, 0.0) + n.cover
                    total += n.cover
        return [per[f] / total if total else 0.0 for f in features], "tree_importance"
    if model.kind == "linear" and model.weights:
        return [abs(model.weights.get(f, 0.0)) for f in features], "abs_coefficient"
    return [1.0 / len(features)] * len(features), "uniform"


def fallback_importance(tickets: DataFrame, models: dict[str, FrozenModel],
                        features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Each model's global importance vector repeated for every ticket, with the method used."""
    items = []
    for name in sorted(models):
        vec, method = importance_vector(models[name], features)
        items += [F.struct(F.lit(name).alias("model_name"), F.lit(f).alias("feature"),
                           F.lit(float(v)).alias("importance"), F.lit(method).alias("method"))
                  for f, v in zip(features, vec)]
    return tickets.select("ticket_id", F.inline(F.array(*items)))


def _feature_position(features: Sequence[str] = MODEL_FEATURES) -> Column:
    return F.element_at(F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))]),
                        F.col("feature"))


def global_importance(attributions: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Mean magnitude, mean and population deviation per model and feature, ranked by magnitude.

    Ties in rank go to the feature later in the input order.
    """
    g = attributions.groupBy("model_name", "feature").agg(
        F.avg(F.abs("shap_value")).alias("mean_abs_shap"), F.avg("shap_value").alias("mean_shap"),
        F.stddev_pop("shap_value").alias("std_shap"))
    w = Window.partitionBy("model_name").orderBy(F.col("mean_abs_shap").desc(), _feature_position(features).desc())
    return g.withColumn("rank", F.row_number().over(w).cast("int"))


def top_global_factors(importance: DataFrame, k: int = 10) -> DataFrame:
    """The k features of each model with the largest mean magnitude (ties by name) and their direction."""
    w = Window.partitionBy("model_name").orderBy(F.col("mean_abs_shap").desc(), F.col("feature").asc())
    return (importance.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("model_name", "rank", "feature", "mean_abs_shap",
                    F.when(F.col("mean_shap") > 0, "increases").otherwise("decreases").alias("direction")))


def feature_value_text(feature: Column, values: Column) -> Column:
    """The raw value of a factor's source column as text.

    ``values`` is a map from source column to value as text, built by
    ``raw_value_map``.
    """
    return F.element_at(values, feature)


#: Names of region indicators start with either, in fixed and in fitted encodings.
REGION_INDICATORS = ("region_", "region=")


def raw_value_map(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> Column:
    """Map source column -> value as text: region as stored, integers plain, others to 4 decimals."""
    items = []
    extra = ["region"] if "region" in df.columns else []
    for f in [x for x in features if not x.startswith(REGION_INDICATORS)] + extra:
        c = F.col(f)
        if f == "region":
            txt = c
        elif f in INTEGER_FEATURES:
            txt = c.cast("bigint").cast("string")
        else:
            txt = F.format_string("%.4f", F.round(c.cast("double"), 4))
        items += [F.lit(f), F.when(c.isNotNull(), txt)]
    return F.create_map(*items)


def top_factors(attributions: DataFrame, raw: DataFrame, n: int = 3,
                features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Each ticket's n strongest factors with direction, source column and raw value, plus total strength.

    Factors are ordered by magnitude, ties going to the feature later in the
    input order.  ``raw`` holds each ticket's training-set values (with the
    derived features).  Only twelve values per ticket are collected.
    """
    indicator = F.col("feature").startswith(REGION_INDICATORS[0]) | F.col("feature").startswith(REGION_INDICATORS[1])
    original = F.when(indicator, F.lit("region")).otherwise(F.col("feature"))
    a = attributions.select("ticket_id", "feature", "shap_value", original.alias("original_feature"),
                            _feature_position(features).alias("pos"))
    per = a.groupBy("ticket_id").agg(
        F.sort_array(F.collect_list(F.struct(F.abs("shap_value").alias("m"), F.col("pos"), F.col("feature"),
                                             F.col("shap_value"), F.col("original_feature"))), asc=False)
        .alias("fs"),
        F.sum(F.abs("shap_value")).alias("prediction_strength"))
    values = raw.select("ticket_id", raw_value_map(raw, features).alias("vals"))
    top = F.transform(F.slice("fs", 1, n), lambda x: F.struct(
        x["feature"].alias("feature"), x["shap_value"].alias("shap_value"),
        F.when(x["shap_value"] > 0, "increases").otherwise("decreases").alias("contribution"),
        F.element_at(F.col("vals"), x["original_feature"]).alias("feature_value"),
        x["original_feature"].alias("original_feature")))
    return per.join(values, "ticket_id", "left").select("ticket_id", top.alias("top_features"), "prediction_strength")


def attach_explanations(scored: DataFrame, factors: DataFrame, n: int = 3) -> DataFrame:
    """Each scored ticket with its first n stored factors, or an empty list when none are stored."""
    empty = F.array().cast("array<struct<feature:string,shap_value:double,contribution:string,"
                           "feature_value:string,original_feature:string>>")
    return scored.join(factors.select("ticket_id", "top_features"), "ticket_id", "left") \
        .withColumn("top_features", F.coalesce(F.slice("top_features", 1, n), empty))
