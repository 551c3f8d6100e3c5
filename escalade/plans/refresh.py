"""End-to-end batch jobs: the nightly refresh and the explanation run."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escalade.operators import attribution as attr
from escalade.operators.encoding import Encoding, with_derived
from escalade.operators.features import DEFAULT_AS_OF, features_core
from escalade.operators.monitoring import at_risk_tickets, risk_worklist
from escalade.operators.text import ticket_sentiment
from escalade.plans import etl, store, training
from escalade.plans.common import Tables, warehouse_for
from escalade.plans.frozen import ticket_facts
from escalade.sources.sinks import write_json_lines

LOADERS = {"logistic_regression": LogisticRegressionModel, "xgboost": GBTClassificationModel,
           "random_forest": RandomForestClassificationModel}


def explain_test_tickets(spark: SparkSession, source: str, warehouse=None,
                         inputs: training.TrainingContext | None = None) -> DataFrame:
    """Reload the best trained model, attribute its test-row log-odds, write per-ticket and global factors.

    Tree models are read back into path tables and attributed exactly; the
    logistic model is attributed against the training-row mean.  Returns
    the per-ticket top factors with the values that the training set holds,
    region indicators being traced back to ``region``.  Inputs are encoded as
    they were when the model was trained, whatever tickets came since.
    """
    wh = warehouse_for(spark, warehouse)
    if not wh.exists("best_model"):
        inputs = inputs or training.TrainingContext(spark, source)
        training.train_compare_models(spark, source, wh, inputs)
    raw = inputs.raw if inputs else with_derived(store.split_training_set(spark, source))
    best = wh.read("best_model").first()["model_name"]
    model = LOADERS[best].load(wh.path(f"models/{best}"))
    encoding = Encoding.load(wh, f"models/{best}")
    names = encoding.names()
    vec = encoding.apply(raw, "ticket_id", "split").checkpoint().select("ticket_id", "split",
                            *[F.col("features")[i].alias(f"f{i}") for i in range(len(names))])
    cols = [f"f{i}" for i in range(len(names))]
    test = vec.where(F.col("split") == "test")
    if best == "logistic_regression":
        coef = model.coefficients.toArray()
        frozen = attr.FrozenModel(best, "linear", float(coef[-1]), {c: float(w) for c, w in zip(cols, coef[:-1])})
        long = attr.linear_attributions(test, vec.where(F.col("split") == "train"), frozen, cols)
    else:
        frozen = mllib_trees(best, model, cols)
        long = attr.tree_attributions(test, {best: frozen}, cols)
    # Positions are named f0, f1, ... while computing, as the encoded names
    # may differ only in case; the readable names are put back at the end.
    rename = F.create_map(*[x for c, n in zip(cols, names) for x in (F.lit(c), F.lit(n))])
    long = long.withColumn("feature", F.element_at(rename, F.col("feature"))).checkpoint()
    factors = attr.top_factors(long, raw.where(F.col("split") == "test"), features=names)
    factors = factors.checkpoint()
    write_json_lines(factors, wh.path("explanations/best_model_factors_jsonl"))
    attr.global_importance(long, names).write.mode("overwrite").option("header", True) \
        .csv(wh.path("explanations/best_model_importance_csv"))
    return factors


def score_with_saved_models(spark: SparkSession, source: str, warehouse=None, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Escalation probability of every ticket in ``source``, also those without text, under each saved model.

    Each model's own encoding is read back with it, so nothing is fitted on the
    tickets that are scored.  A warehouse without models gets them first, from
    the tickets in ``source``.
    """
    wh, t = warehouse_for(spark, warehouse), Tables(spark, source)
    if not wh.exists("best_model"):
        training.train_compare_models(spark, source, wh)
    core = features_core(t.tickets, t.ticket_events, t.customers, t.agents, as_of=as_of)
    rows = with_derived(core.join(ticket_sentiment(t.ticket_events, t.lexicon), "ticket_id", "left")
                        .withColumn("escalated_flag", F.lit(None).cast("int"))).checkpoint()
    scored = []
    for name in (n for n in training.tr.MODEL_ORDER if wh.exists(f"models/{n}_scaling")):
        inputs = Encoding.load(wh, f"models/{name}").apply(rows, "ticket_id", "escalated_flag")
        found = training.tr.test_probabilities(LOADERS[name].load(wh.path(f"models/{name}")), inputs, name == "logistic_regression")
        scored.append(found.select("ticket_id", F.lit(name).alias("model_name"), "probability"))
    return reduce(DataFrame.unionByName, scored)


def score_with_saved_model(spark: SparkSession, source: str, warehouse=None,
                           as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Escalation probability of every ticket in ``source`` under the best saved model."""
    wh = warehouse_for(spark, warehouse)
    scored = score_with_saved_models(spark, source, wh, as_of)
    return scored.where(F.col("model_name") == wh.read("best_model").first()["model_name"]).select("ticket_id", "probability")


def mllib_trees(name: str, model, cols: list[str]):
    """An MLlib tree ensemble as a path table model: boosted trees in log-odds, forest in probability."""
    from escalade.operators.scoring import FrozenModel, Node

    kind = "boosted" if isinstance(model, GBTClassificationModel) else "forest"
    trees = {}
    weights = list(model.treeWeights)
    for t, tree in enumerate(model.trees):
        nodes: dict[int, Node] = {}
        counter = [0]

        def walk(jnode, scale):
            nid = counter[0]
            counter[0] += 1
            stats = jnode.impurityStats().stats()
            cover = float(stats[0]) if kind == "boosted" else float(sum(stats))
            if jnode.getClass().getSimpleName() == "LeafNode":
                if kind == "boosted":
                    value = 2.0 * scale * jnode.prediction()
                else:
                    value = float(stats[1]) / float(sum(stats)) if sum(stats) else 0.0
                nodes[nid] = Node(None, None, None, None, value, cover)
                return nid
            split = jnode.split()
            feature = cols[split.featureIndex()]
            threshold = float(split.threshold())
            nodes[nid] = Node(feature, threshold, None, None, None, cover)
            left = walk(jnode.leftChild(), scale)
            right = walk(jnode.rightChild(), scale)
            nodes[nid].left, nodes[nid].right = left, right
            return nid

        walk(tree._java_obj.rootNode(), weights[t])
        trees[t] = nodes
    return FrozenModel(name, kind, 0.0, {}, trees)


def nightly_refresh(spark: SparkSession, source: str, warehouse=None,
                    run_time: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Run the batch chain: clean, build features and store, train, explain, score, publish the worklist.

    Every stage publishes its tables to one warehouse; returns the published
    worklist of the best model's scores.  ``run_time`` dates the audit rows and
    the stored ticket ages.
    """
    wh = warehouse_for(spark, warehouse)
    etl.run_ticket_etl(spark, source, run_time, warehouse=wh)
    rows = store.build_feature_store(spark, source, warehouse=wh, generated_at=run_time, as_of=run_time)
    ctx = training.TrainingContext(spark, source, store.split_training_set(spark, source, rows=rows))
    training.train_compare_models(spark, source, warehouse=wh, inputs=ctx, when=run_time)
    explain_test_tickets(spark, source, warehouse=wh, inputs=ctx)
    best = wh.read("best_model").first()["model_name"]
    model = LOADERS[best].load(wh.path(f"models/{best}"))
    probs = training.tr.test_probabilities(model, ctx.matrix, best == "logistic_regression")
    scored = probs.select("ticket_id", F.col("probability").alias("risk_score")).join(
        ticket_facts(Tables(spark, source).tickets), "ticket_id", "left")
    worklist = risk_worklist(at_risk_tickets(scored))
    return wh.replace("risk_worklist", worklist, sort_by="position")
