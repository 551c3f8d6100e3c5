"""Attributions against brute-force Shapley values, the logistic fit against a Newton solve,
exact order statistics, evaluation and monitoring edges."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from escalade.operators import attribution as attr
from escalade.operators import monitoring
from escalade.operators.scoring import FrozenModel, Node, predict_numpy
from escalade.operators.selection import exact_median, exact_medians, kth_smallest

FEATS = ["a", "b", "c"]


def small_forest(kind="boosted"):
    # Tree 0 splits on a twice along one path; tree 1 on b then c.
    t0 = {0: Node("a", 0.5, 1, 2, None, 10), 1: Node("a", 0.2, 3, 4, None, 6), 2: Node(None, None, None, None, 1.0, 4),
          3: Node(None, None, None, None, -1.0, 2), 4: Node(None, None, None, None, 0.5, 4)}
    t1 = {0: Node("b", 0.0, 1, 2, None, 10), 1: Node(None, None, None, None, 0.3, 3),
          2: Node("c", 1.0, 3, 4, None, 7), 3: Node(None, None, None, None, -0.2, 5),
          4: Node(None, None, None, None, 0.8, 2)}
    return FrozenModel("m", kind, 0.0, {}, {0: t0, 1: t1})


def expected_value(tree, x, known, nid=0):
    n = tree[nid]
    if n.feature is None:
        return n.leaf_value
    i = FEATS.index(n.feature)
    if i in known:
        return expected_value(tree, x, known, n.left if x[i] <= n.threshold else n.right)
    return sum(tree[c].cover / n.cover * expected_value(tree, x, known, c) for c in (n.left, n.right))


def brute_shap(model, x):
    d = len(FEATS)
    scale = 1.0 / len(model.trees) if model.kind == "forest" else 1.0
    v = lambda s: sum(expected_value(t, x, set(s)) for t in model.trees.values()) * scale
    phi = []
    for i in range(d):
        others = [j for j in range(d) if j != i]
        total = 0.0
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = math.factorial(len(s)) * math.factorial(d - len(s) - 1) / math.factorial(d)
                total += w * (v(s + (i,)) - v(s))
        phi.append(total)
    return np.array(phi), v(())


@pytest.mark.parametrize("kind", ["boosted", "forest"])
def test_tree_shap_matches_brute_force(spark, kind):
    m = small_forest(kind)
    xs = np.array([[0.1, -1.0, 2.0], [0.3, 1.0, 0.5], [0.9, 0.0, 1.0], [0.5, 2.0, 3.0]])
    df = spark.createDataFrame([(i, *map(float, x)) for i, x in enumerate(xs)], "ticket_id long, a double, b double, c double")
    got = attr.tree_attributions(df, {"m": m}, FEATS).collect()
    table = {(r.ticket_id, r.feature): r.shap_value for r in got}
    for i, x in enumerate(xs):
        phi, base = brute_shap(m, x)
        assert [table[(i, f)] for f in FEATS] == pytest.approx(phi, abs=1e-12)
        raw = predict_numpy(FrozenModel("m", "boosted", 0.0, {}, m.trees), x[None, :], FEATS)
        out = math.log(raw[0] / (1 - raw[0])) * (0.5 if kind == "forest" else 1.0)
        assert base + phi.sum() == pytest.approx(out, abs=1e-9)


def test_agnostic_shap_sums_to_difference(spark):
    m = small_forest("forest")
    bg = [{"a": 0.0, "b": 0.0, "c": 0.0}, {"a": 1.0, "b": 1.0, "c": 2.0}]
    df = spark.createDataFrame([(1, 0.1, -1.0, 2.0), (2, 0.9, 3.0, 0.0)], "ticket_id long, a double, b double, c double")
    got = attr.agnostic_attributions(df, bg, m, FEATS).collect()
    for tid, x in ((1, [0.1, -1.0, 2.0]), (2, [0.9, 3.0, 0.0])):
        phi = sum(r.shap_value for r in got if r.ticket_id == tid)
        full = predict_numpy(m, np.array([x]), FEATS)[0]
        none = predict_numpy(m, np.array([[b[f] for f in FEATS] for b in bg]), FEATS).mean()
        assert phi == pytest.approx(full - none, abs=1e-12)


def test_agnostic_shap_with_many_inputs_that_no_tree_looks_at(spark):
    """Thirty inputs would have 2^30 coalitions; the trees look at three of them."""
    m, others = small_forest("forest"), [f"o{i}" for i in range(27)]
    bg = [{"a": 0.0, "b": 0.0, "c": 0.0} | dict.fromkeys(others, 0.0)]
    df = spark.createDataFrame([(1, 0.9, 3.0, 0.0)], "ticket_id long, a double, b double, c double")
    few = {r.feature: r.shap_value for r in attr.agnostic_attributions(df, bg, m, FEATS).collect()}
    many = {r.feature: r.shap_value for r in attr.agnostic_attributions(df.select("*", *[F.lit(1.0).alias(o) for o in others]), bg, m, [*FEATS, *others]).collect()}
    assert any(few.values()) and many == pytest.approx(few | dict.fromkeys(others, 0.0), abs=1e-12)


def test_agnostic_shap_is_worked_out_once_for_rows_between_the_same_thresholds(spark):
    m, asked, known = small_forest("forest"), [], {}
    xs = np.array([[0.1, 0.0, 1.0], [0.2, -5.0, 0.5], [0.2, 0.1, 1.0], [math.nan, 0.1, 7.0], [0.6, 3.0, 1.1]])
    cuts = [m.thresholds(f) for f in FEATS]

    def values(few):
        asked.append(len(few))
        return predict_numpy(m, few, FEATS)[:, None] * np.ones(3)

    for _ in range(2):
        got = attr.once_per_cell(xs, cuts, values, known, 10)
        assert got[:, 0].tolist() == predict_numpy(m, xs, FEATS).tolist()
    assert asked == [3]


def test_exact_order_statistics(spark):
    vals = [5.0, 1.0, 3.0, 10.0, 2.0, 2.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    assert exact_median(df, "x", accuracy=10) == 2.5
    assert kth_smallest(df, "x", [0, 5], 6, accuracy=10) == {0: 1.0, 5: 10.0}


def test_medians_of_all_columns_share_their_passes(spark):
    rows = [(float(i * 7919 % 1000), None if i % 3 else float(i), 4.0, None) for i in range(1000)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("medians", "medians")
    try:
        got = exact_medians(df, ["a", "b", "c", "d"], accuracy=10)
    finally:
        context.setJobGroup("", "")
    assert got == {"a": 499.5, "b": 499.5, "c": 4.0, "d": None}
    assert len(tracker.getJobIdsForGroup("medians")) <= 12


def test_global_positions_are_dense(spark):
    df = spark.range(0, 1000).select(F.col("id").alias("ticket_id"), (F.col("id") % 37 / 37.0).alias("risk_score"))
    pos = monitoring.global_positions(df, [F.col("risk_score").desc(), F.col("ticket_id").asc()]).collect()
    ordered = sorted(pos, key=lambda r: (-r.risk_score, r.ticket_id))
    assert [r.position for r in ordered] == list(range(1, 1001))
