"""Jobs over saved model scores: labels, votes, agreement, metrics and losses.

model_scores holds one probability vector per (row_id, view, seed, model);
its positions follow SCORE_LABELS.  'oof' rows were scored by a model that
did not see them and are checked against the training labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kernelwise.functions import probability as P
from kernelwise.operators import labels as L
from kernelwise.operators import scores as S
from kernelwise.plans.oracle_sql import TRAINING_ROWS_CTE
from kernelwise.sources.tables import SCORE_LABELS, model_scores, oof_truth, training_rows

RUN = ["view", "seed", "model"]
WIDTH = len(SCORE_LABELS)


def _test_scores(spark, root) -> DataFrame:
    return model_scores(spark, root).where(F.col("split") == "test")


def _oof_with_truth(spark, root) -> DataFrame:
    """oof rows of every run with the true label and its position code."""
    oof = model_scores(spark, root).where(F.col("split") == "oof")
    truth = L.encode_labels(oof_truth(spark, root), SCORE_LABELS, out="code").withColumnRenamed("label", "truth")
    return oof.join(truth, "row_id")


def predict_label(spark: SparkSession, root: str) -> DataFrame:
    """Predicted label and confidence of every saved probability vector."""
    df = S.with_prediction(model_scores(spark, root), SCORE_LABELS)
    return df.select("row_id", "split", "view", "seed", "model", "label", "confidence")


PREDICT_LABEL_SQL = """
SELECT row_id, split, view, seed, model,
       [1, 2, 3, 4, 5, 10][list_position(probability, list_max(probability))]::INT AS label,
       list_max(probability) AS confidence
FROM model_scores"""


def probability_features(spark: SparkSession, root: str) -> DataFrame:
    """Top probability, gap to the second and entropy of each saved vector after clipping."""
    p = P.clip_normalise("probability", 1e-12, 1.0)
    df = model_scores(spark, root).select("row_id", "view", "seed", "model", p.alias("p"))
    return df.select(
        "row_id", "view", "seed", "model",
        P.top("p").alias("top"),
        (P.top("p") - P.second("p")).alias("gap"),
        P.entropy("p").alias("entropy"),
    )


PROBABILITY_FEATURES_SQL = """
WITH c AS (
  SELECT row_id, view, seed, model,
         list_transform(probability, lambda x: least(greatest(x, 1e-12), 1.0)) AS q
  FROM model_scores
), p AS (
  SELECT row_id, view, seed, model,
         list_transform(q, lambda x: x / list_reduce(q, lambda a, b: a + b)) AS p
  FROM c
)
SELECT row_id, view, seed, model, list_max(p) AS top,
       list_max(p) - list_sort(p, 'DESC')[2] AS gap,
       -list_reduce(list_transform(p, lambda x: x * ln(x)), lambda a, b: a + b) AS entropy
FROM p"""


def soft_vote(spark: SparkSession, root: str) -> DataFrame:
    """Mean test probability over all runs per row, with the predicted label."""
    v = S.soft_vote(_test_scores(spark, root), WIDTH)
    v = S.with_prediction(v, SCORE_LABELS)
    return v.select("row_id", "runs", "probability", "label", "confidence")


SOFT_VOTE_SQL = """
WITH m AS (
  SELECT row_id, count(*)::INT AS runs,
         [avg(probability[1]), avg(probability[2]), avg(probability[3]),
          avg(probability[4]), avg(probability[5]), avg(probability[6])] AS probability
  FROM model_scores WHERE split = 'test' GROUP BY row_id
)
SELECT row_id, runs, probability,
       [1, 2, 3, 4, 5, 10][list_position(probability, list_max(probability))]::INT AS label,
       list_max(probability) AS confidence
FROM m"""


def majority_vote(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent predicted label across runs per test row, with its vote share."""
    return S.majority_vote(_test_scores(spark, root), SCORE_LABELS)


_VOTES_CTE = """
votes AS (
  SELECT row_id, view, [1, 2, 3, 4, 5, 10][list_position(probability, list_max(probability))] AS vote
  FROM model_scores WHERE split = 'test'
)"""

MAJORITY_VOTE_SQL = "WITH " + _VOTES_CTE + """,
c AS (SELECT row_id, vote, count(*) AS n FROM votes GROUP BY row_id, vote),
t AS (SELECT row_id, sum(n) AS total FROM c GROUP BY row_id)
SELECT c.row_id, arg_max(vote, n * 100 - vote)::INT AS label,
       max(n)::DOUBLE / any_value(total) AS agreement, any_value(total)::INT AS votes
FROM c JOIN t USING (row_id) GROUP BY c.row_id"""


def view_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Share of feature views whose own majority label equals the overall majority."""
    return S.view_agreement(_test_scores(spark, root), SCORE_LABELS)


VIEW_AGREEMENT_SQL = "WITH " + _VOTES_CTE + """,
oc AS (SELECT row_id, vote, count(*) AS n FROM votes GROUP BY row_id, vote),
overall AS (SELECT row_id, arg_max(vote, n * 100 - vote) AS label FROM oc GROUP BY row_id),
vc AS (SELECT row_id, view, vote, count(*) AS n FROM votes GROUP BY row_id, view, vote),
per_view AS (SELECT row_id, view, arg_max(vote, n * 100 - vote) AS vlabel FROM vc GROUP BY row_id, view)
SELECT o.row_id, o.label::INT AS label, count(*)::INT AS views,
       count(*) FILTER (WHERE v.vlabel = o.label)::DOUBLE / count(*) AS view_agreement
FROM overall o JOIN per_view v USING (row_id) GROUP BY o.row_id, o.label"""


def oof_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, macro and weighted F-score and log loss of each saved run on its oof rows."""
    df = _oof_with_truth(spark, root).withColumn("pred", L.decode_labels(P.argmax("probability"), SCORE_LABELS))
    df = df.withColumn("nll", -F.log(S.true_class_probability("probability", "code")))
    metrics = S.classification_metrics(df, SCORE_LABELS, RUN, truth="truth", pred="pred")
    ll = df.groupBy(*RUN).agg(F.avg("nll").alias("log_loss"))
    return metrics.join(ll, RUN).select(*RUN, "rows", "accuracy", "f1_macro", "f1_weighted", "log_loss")


_OOF_CTE = """
truth AS (SELECT DISTINCT row_id, label AS truth FROM feature_rows WHERE label IS NOT NULL),
oof AS (
  SELECT s.*, t.truth,
         [1, 2, 3, 4, 5, 10][list_position(probability, list_max(probability))] AS pred,
         list_position([1, 2, 3, 4, 5, 10], t.truth) AS pos
  FROM model_scores s JOIN truth t USING (row_id) WHERE s.split = 'oof'
)"""

OOF_METRICS_SQL = "WITH " + _OOF_CTE + """,
labs AS (SELECT unnest([1, 2, 3, 4, 5, 10]) AS lab),
per AS (
  SELECT view, seed, model, lab,
         count(*) FILTER (WHERE truth = lab) AS t,
         count(*) FILTER (WHERE pred = lab) AS p,
         count(*) FILTER (WHERE truth = lab AND pred = lab) AS b
  FROM oof, labs GROUP BY view, seed, model, lab
),
f AS (
  SELECT view, seed, model,
         avg(CASE WHEN t + p > 0 THEN 2.0 * b / (t + p) END) AS f1_macro,
         sum(CASE WHEN t + p > 0 THEN 2.0 * b / (t + p) * t ELSE 0 END) / sum(t) AS f1_weighted
  FROM per GROUP BY view, seed, model
),
a AS (
  SELECT view, seed, model, count(*)::BIGINT AS rows,
         avg(CASE WHEN truth = pred THEN 1.0 ELSE 0.0 END) AS accuracy,
         avg(-ln(list_transform(probability, lambda x: least(greatest(x, 1e-15), 1 - 1e-15))[pos]
             / list_reduce(list_transform(probability, lambda x: least(greatest(x, 1e-15), 1 - 1e-15)), lambda u, v: u + v))) AS log_loss
  FROM oof GROUP BY view, seed, model
)
SELECT a.view, a.seed, a.model, rows, accuracy, f1_macro, f1_weighted, log_loss
FROM a JOIN f USING (view, seed, model)"""


def fold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-fold accuracy of each saved run, plus pooled and mean-of-folds accuracy."""
    df = _oof_with_truth(spark, root).withColumn("pred", L.decode_labels(P.argmax("probability"), SCORE_LABELS))
    per_fold = df.groupBy(*RUN, "fold").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("truth") == F.col("pred"), 1)).alias("hits")
    ).withColumn("accuracy", F.col("hits") / F.col("rows"))
    pooled = per_fold.groupBy(*RUN).agg(
        F.sum("rows").alias("rows"), F.sum("hits").alias("hits"), F.avg("accuracy").alias("mean_fold_accuracy")
    ).select(*RUN, F.lit(None).cast("int").alias("fold"), F.col("rows").cast("long").alias("rows"),
             (F.col("hits") / F.col("rows")).alias("accuracy"), "mean_fold_accuracy")
    folds = per_fold.select(*RUN, F.col("fold").cast("int").alias("fold"), F.col("rows").cast("long").alias("rows"),
                            "accuracy", F.lit(None).cast("double").alias("mean_fold_accuracy"))
    return folds.unionByName(pooled)


FOLD_METRICS_SQL = "WITH " + _OOF_CTE + """,
pf AS (
  SELECT view, seed, model, fold::INT AS fold, count(*)::BIGINT AS rows,
         count(*) FILTER (WHERE truth = pred) AS hits
  FROM oof GROUP BY view, seed, model, fold
)
SELECT view, seed, model, fold, rows, hits::DOUBLE / rows AS accuracy, NULL::DOUBLE AS mean_fold_accuracy FROM pf
UNION ALL
SELECT view, seed, model, NULL::INT, sum(rows)::BIGINT, sum(hits)::DOUBLE / sum(rows), avg(hits::DOUBLE / rows)
FROM pf GROUP BY view, seed, model"""


def oof_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """One-against-rest ROC AUC of each class entry, per saved run, on oof rows."""
    df = _oof_with_truth(spark, root).select(*RUN, "code", F.posexplode("probability").alias("entry", "score"))
    df = df.withColumn("positive", F.col("code") == F.col("entry"))
    auc = S.roc_auc(df, RUN + ["entry"])
    auc = auc.where((F.col("positives") > 0) & (F.col("negatives") > 0))
    return auc.select(*RUN, L.decode_labels(F.col("entry"), SCORE_LABELS).cast("int").alias("label"), "positives", "auc")


OOF_ROC_AUC_SQL = "WITH " + _OOF_CTE + """,
e AS (
  SELECT view, seed, model, truth, u.i AS i, probability[u.i] AS score
  FROM oof, (SELECT unnest(range(1, 7)) AS i) u
),
lab AS (SELECT view, seed, model, i, [1, 2, 3, 4, 5, 10][i] AS label, score, truth = [1, 2, 3, 4, 5, 10][i] AS pos FROM e),
r AS (SELECT *, rank() OVER (PARTITION BY view, seed, model, i ORDER BY score) AS lo,
             count(*) OVER (PARTITION BY view, seed, model, i, score) AS ties FROM lab)
SELECT view, seed, model, label::INT AS label, count(*) FILTER (WHERE pos)::BIGINT AS positives,
       (sum(CASE WHEN pos THEN lo + (ties - 1) / 2.0 ELSE 0 END)
         - count(*) FILTER (WHERE pos) * (count(*) FILTER (WHERE pos) + 1) / 2.0)
       / (count(*) FILTER (WHERE pos) * count(*) FILTER (WHERE NOT pos)) AS auc
FROM r GROUP BY view, seed, model, label
HAVING count(*) FILTER (WHERE pos) > 0 AND count(*) FILTER (WHERE NOT pos) > 0"""


def soft_losses(spark: SparkSession, root: str, gamma: float = 2.0) -> DataFrame:
    """Class-weighted soft-target cross-entropy and focal loss of each run on its oof rows."""
    counts = L.class_counts(training_rows(spark, root)).select("label", "n")
    weights = {r["label"]: r["weight"] for r in L.class_balanced_weights(counts).collect()}
    wvec = F.array(*[F.lit(float(weights.get(lab, 1.0))) for lab in SCORE_LABELS])
    df = _oof_with_truth(spark, root)
    p = F.greatest(F.element_at("probability", F.col("code") + 1), F.lit(1e-8))
    w = F.element_at(wvec, F.col("code") + 1)
    return df.groupBy(*RUN).agg(
        F.avg(-w * F.log(p)).alias("ce"),
        F.avg(-w * F.pow(F.lit(1.0) - p, F.lit(gamma)) * F.log(p)).alias("focal"),
    )


SOFT_LOSSES_SQL = "WITH " + TRAINING_ROWS_CTE + "," + _OOF_CTE + """,
c AS (SELECT label, count(*) AS n FROM train GROUP BY label),
r AS (SELECT label, (1 - 0.999::DOUBLE) / (1 - pow(0.999::DOUBLE, n) + 1e-12) AS raw FROM c),
w AS (SELECT label, raw / avg(raw) OVER () AS w FROM r)
SELECT view, seed, model,
       avg(-coalesce(w.w, 1.0) * ln(greatest(probability[pos], 1e-8))) AS ce,
       avg(-coalesce(w.w, 1.0) * pow(1 - greatest(probability[pos], 1e-8), 2) * ln(greatest(probability[pos], 1e-8))) AS focal
FROM oof LEFT JOIN w ON w.label = oof.truth GROUP BY view, seed, model"""


def pseudo_label_consensus(spark: SparkSession, root: str, min_confidence: float = 0.92,
                           min_agreement: float = 1.0, min_view_agreement: float = 0.66,
                           max_rows: int = 10000, power: float = 1.0) -> DataFrame:
    """Test rows where the saved runs agree confidently, with label and weight (top max_rows)."""
    return consensus(_test_scores(spark, root), SCORE_LABELS, min_confidence, min_agreement, min_view_agreement, max_rows, power)


def consensus(test: DataFrame, labels: list, min_confidence: float = 0.92, min_agreement: float = 1.0,
              min_view_agreement: float = 0.66, max_rows: int = 10000, power: float = 1.0) -> DataFrame:
    """The same for any runs' scores: row_id, view, seed, model, probability in the order of ``labels``."""
    sv = S.soft_vote(test, len(labels)).select("row_id", P.top("probability").alias("confidence"))
    mv = S.majority_vote(test, labels).select("row_id", "label", "agreement")
    va = S.view_agreement(test, labels).select("row_id", "view_agreement")
    q = sv.join(mv, "row_id").join(va, "row_id").where(
        (F.col("confidence") >= min_confidence) & (F.col("agreement") >= min_agreement)
        & (F.col("view_agreement") >= min_view_agreement)
    )
    top = q.orderBy(F.desc("confidence"), "row_id").limit(max_rows)
    return top.select("row_id", "label", "confidence", F.pow("confidence", F.lit(power)).alias("weight"))


def uncertain_samples(spark: SparkSession, root: str, gap_low: float = 0.10, gap_high: float = 0.35,
                      max_samples: int = 4096, seed: int = 42) -> DataFrame:
    """Test rows whose soft-vote top-two gap lies in [gap_low, gap_high], at most max_samples, chosen at random."""
    v = S.soft_vote(_test_scores(spark, root), WIDTH)
    v = v.select(
        "row_id",
        (P.top("probability") - P.second("probability")).alias("gap"),
        L.decode_labels(P.argmax("probability"), SCORE_LABELS).cast("int").alias("label"),
    ).where(F.col("gap").between(gap_low, gap_high))
    return S.keyed_subset(v, max_samples, seed, purpose="uncertain")


def lid_soft_vote_input(spark: SparkSession, root: str) -> DataFrame:
    return S.soft_vote(_test_scores(spark, root), WIDTH)


def _runs(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.select(*RUN).distinct().orderBy(*RUN).collect()]


def isotonic_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Each run's test vectors mapped entry by entry through monotone maps fitted on its oof rows."""
    from kernelwise.operators.blending import apply_isotonic, fit_isotonic

    oof = _oof_with_truth(spark, root).select(*RUN, "code", F.posexplode("probability").alias("entry", "score"))
    points = oof.select(*RUN, "entry", "score", (F.col("code") == F.col("entry")).cast("double").alias("target"))
    segments = fit_isotonic(points, RUN + ["entry"])
    test = _test_scores(spark, root).select("row_id", *RUN, F.posexplode("probability").alias("entry", "score"))
    mapped = apply_isotonic(test, segments, RUN + ["entry"])
    g = mapped.groupBy("row_id", *RUN).agg(F.sort_array(F.collect_list(F.struct("entry", "mapped"))).alias("_m"))
    vec = F.transform("_m", lambda s: s["mapped"])
    return g.select("row_id", *RUN, P.normalise(vec, 1e-10).alias("probability"))


def _aligned_oof(spark: SparkSession, root: str):
    """Runs and, per oof row scored by every run, the runs' vectors with the truth position."""
    scores = model_scores(spark, root).where(F.col("split") == "oof")
    runs = _runs(scores)
    aligned = S.align_runs(scores, runs, RUN)
    truth = L.encode_labels(oof_truth(spark, root), SCORE_LABELS, out="code")
    return runs, aligned.join(truth.select("row_id", "code"), "row_id")


def _weights_frame(spark: SparkSession, runs: list[tuple], weights, name: str, value: float) -> DataFrame:
    rows = [(v, int(s), m, float(w), float(value)) for (v, s, m), w in zip(runs, weights)]
    return spark.createDataFrame(rows, f"view string, seed int, model string, weight double, {name} double")


def blend_search_logloss(spark: SparkSession, root: str) -> DataFrame:
    """Simplex run weights minimising the oof log loss of the blended vectors."""
    from pyspark import StorageLevel

    from kernelwise.operators.blending import logloss_weights

    runs, aligned = _aligned_oof(spark, root)
    r = len(runs)
    cols = [F.element_at(F.col("probs")[i], F.col("code") + 1).alias(f"q{i}") for i in range(r)]
    cols += [P.row_sum(F.col("probs")[i]).alias(f"s{i}") for i in range(r)]
    terms = aligned.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    w, _ = logloss_weights(terms, r)
    terms.unpersist()
    blend = F.array(*[sum((F.lit(float(w[i])) * F.col("probs")[i][j] for i in range(r)), F.lit(0.0))
                      for j in range(WIDTH)])
    loss = aligned.select(S.true_class_probability(blend, "code").alias("p")).agg(F.avg(-F.log("p"))).first()[0]
    return _weights_frame(spark, runs, w, "blend_log_loss", loss)


def blend_search_accuracy(spark: SparkSession, root: str, steps: int = 1000, sd: float = 0.05,
                          seed: int = 42) -> DataFrame:
    """Run weights found by random hill climbing on the oof accuracy of the blend."""
    from kernelwise.operators.blending import hill_climb_weights

    runs, aligned = _aligned_oof(spark, root)
    flat = aligned.select(F.flatten("probs").alias("probs"), "code")
    w, acc = hill_climb_weights(flat, len(runs), WIDTH, steps=steps, sd=sd, seed=seed)
    return _weights_frame(spark, runs, w, "blend_accuracy", acc)


def lid_temperature(spark: SparkSession, root: str, t_min: float = 1.0, t_max: float = 2.5,
                    power: float = 1.0) -> DataFrame:
    """Soft-voted test vectors softened by a temperature rising with the row's scaled LID."""
    from kernelwise.plans.graph import lid_inductive

    vote = S.soft_vote(_test_scores(spark, root), WIDTH).select("row_id", "probability")
    lid = lid_inductive(spark, root).where(F.col("split") == "test").select("row_id", "lid_scaled")
    t = F.lit(t_min) + F.lit(t_max - t_min) * F.pow(
        F.least(F.greatest(F.col("lid_scaled"), F.lit(0.0)), F.lit(1.0)), F.lit(power))
    t = F.least(F.greatest(t, F.lit(1e-3)), F.lit(1e6))
    joined = vote.join(lid, "row_id").withColumn("temperature", t)
    logits = F.transform("probability", lambda x: F.log(x + F.lit(1e-12)) / F.col("temperature"))
    return joined.select("row_id", "temperature", P.softmax(logits).alias("probability"))


def _lid_temperature_sql() -> str:
    from kernelwise.plans.graph import LID_INDUCTIVE_SQL

    return "WITH lid AS (" + LID_INDUCTIVE_SQL + """),
sv AS (
  SELECT row_id,
         [avg(probability[1]), avg(probability[2]), avg(probability[3]),
          avg(probability[4]), avg(probability[5]), avg(probability[6])] AS p
  FROM model_scores WHERE split = 'test' GROUP BY row_id
),
t AS (
  SELECT sv.row_id, p,
         least(greatest(1.0 + 1.5 * pow(least(greatest(lid.lid_scaled, 0.0), 1.0), 1.0), 1e-3), 1e6) AS temperature
  FROM sv JOIN lid ON lid.row_id = sv.row_id AND lid.split = 'test'
),
z AS (SELECT row_id, temperature, list_transform(p, lambda x: ln(x + 1e-12) / temperature) AS z FROM t)
SELECT row_id, temperature,
       list_transform(z, lambda v: exp(v - list_max(z))
                      / list_reduce(list_transform(z, lambda u: exp(u - list_max(z))), lambda a, b: a + b)) AS probability
FROM z"""


LID_TEMPERATURE_SQL = _lid_temperature_sql()
