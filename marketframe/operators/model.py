"""The 14-day price-direction model: training, scoring, evaluation and serving.

Boosted trees come from MLlib's ``GBTClassifier``. Early stopping on the
validation AUC is done after the fact: every tree of the fitted model is
evaluated on the validation rows (vectorised numpy over Arrow batches), the
cumulative margins give one exact AUC per round, and the model is cut to the
best round count. The model, a one-row manifest and the feature importances
are saved under one folder.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.functions.columns import FEATURE_COLUMNS
from marketframe.functions.exprs import round_half_even
from marketframe.operators.evaluation import (
    apply_calibration, binary_metrics, class_weights, confusion_matrix, fit_calibration, roc_auc,
)
from marketframe.operators.regime import market_of

# Boosting settings of the direction model.
GBT_PARAMS = dict(
    stepSize=0.01, maxDepth=4, minInstancesPerNode=100, subsamplingRate=0.9,
    featureSubsetStrategy="0.9", seed=42, lossType="logistic",
)
MAX_ROUNDS = 1000
PATIENCE = 100
HORIZON = "14d"
SCORES_PER_GROUP = 500_000  # about as many of a round's scores are sorted at once
BORDER_ROWS = 10_000
ROWS_PER_TASK = 20_000  # fewer would spend more time on starting tasks than on growing trees


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features", handleInvalid="keep").transform(df)


def weighted_training_rows(train: DataFrame) -> DataFrame:
    """Training rows with their class weight (a two-row broadcast lookup)."""
    w = class_weights(train).select("label", "weight")
    return train.join(F.broadcast(w), "label")


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt evenly over the cores of the cluster, however few files they are stored in."""
    tasks = min(rows.sparkSession.sparkContext.defaultParallelism, 1 + rows.count() // ROWS_PER_TASK)
    return rows.repartition(tasks, "ticker", "date")


def fit_trees(train: DataFrame, rounds: int) -> GBTClassificationModel:
    """Grow ``rounds`` trees.

    Every round passes over all rows several times, so they are spread over
    all cores. They are sorted, as the rows that a round samples depend on
    their order, and kept, as the bins of the features take several reads.
    """
    rows = _assemble(weighted_training_rows(spread(train).sortWithinPartitions("ticker", "date"))).select(
        "features", F.col("label").cast("double").alias("label"), "weight").persist()
    try:
        return GBTClassifier(maxIter=rounds, weightCol="weight", **GBT_PARAMS).fit(rows)
    finally:
        rows.unpersist()


def tree_table(model_path: str, spark: SparkSession) -> DataFrame:
    """The saved model's node table: one row per tree node, with the tree weight."""
    nodes = spark.read.parquet(f"{model_path}/data")
    weights = spark.read.parquet(f"{model_path}/treesMetadata").select(
        F.col("_1").alias("treeID"), F.col("_3").alias("tree_weight"))
    return nodes.join(F.broadcast(weights), "treeID").select(
        "treeID", "tree_weight", F.col("nodeData.id").alias("id"), F.col("nodeData.prediction").alias("prediction"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("threshold"),
    )


def _pack_trees(nodes: pd.DataFrame):
    """Per tree: arrays of left, right, feature, threshold and prediction by node id."""
    trees = []
    for tid, g in nodes.sort_values(["treeID", "id"]).groupby("treeID", sort=True):
        n = int(g["id"].max()) + 1
        arr = {k: np.zeros(n) for k in ["prediction", "threshold"]}
        ints = {k: np.full(n, -1, dtype=np.int64) for k in ["left", "right", "feature"]}
        idx = g["id"].to_numpy()
        for k in arr:
            arr[k][idx] = g[k].fillna(0.0).to_numpy()
        for k in ints:
            ints[k][idx] = g[k].fillna(-1).to_numpy().astype(np.int64)
        trees.append((float(g["tree_weight"].iloc[0]), ints["left"], ints["right"], ints["feature"],
                      arr["threshold"], arr["prediction"]))
    return trees


def _leaf_values(x: np.ndarray, tree) -> np.ndarray:
    _, left, right, feature, threshold, prediction = tree
    node = np.zeros(len(x), dtype=np.int64)
    rows = np.arange(len(x))
    while True:
        f = feature[node]
        inner = left[node] >= 0
        if not inner.any():
            return prediction[node]
        go_left = x[rows, np.where(inner, f, 0)] <= threshold[node]
        node = np.where(inner, np.where(go_left, left[node], right[node]), node)


def _margins(x: np.ndarray, trees: list[tuple]) -> np.ndarray:
    """Each row's raw score after every boosting round."""
    return np.cumsum(np.column_stack([_leaf_values(x, t) for t in trees]) * np.array([t[0] for t in trees]), axis=1)


def _count_wins(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
    """UP and DOWN rows of a group and the pairs of them in the right order, equal scores counting half."""
    margins, up = np.frombuffer(b"".join(group["margins"])), np.frombuffer(b"".join(group["up"]), dtype=bool)
    order = np.argsort(margins)
    margins, up = margins[order], up[order].astype(np.int64)
    starts = np.flatnonzero(np.r_[True, margins[1:] != margins[:-1]])
    ups, downs = np.add.reduceat(up, starts), np.add.reduceat(1 - up, starts)
    return pd.DataFrame([(*key, ups.sum(), downs.sum(), (ups * (downs.cumsum() - downs / 2)).sum())])


def staged_auc(validation: DataFrame, model_path: str) -> DataFrame:
    """(round, auc): the exact AUC of the validation rows after every boosting round.

    The trees (bounded by rounds x 2^depth nodes) travel with the task; the
    validation rows stay distributed and are scored in Arrow batches. Scores
    are packed by round and, if there are many, by ranges of the score. The
    range borders come from a few rows and only even out the groups' sizes.
    """
    trees = _pack_trees(tree_table(model_path, validation.sparkSession).toPandas())
    cols = FEATURE_COLUMNS
    ranges, borders = 1 + validation.count() // SCORES_PER_GROUP, np.empty((0, len(trees)))
    if ranges > 1:
        few = validation.select(*cols).orderBy(F.xxhash64(*cols)).limit(BORDER_ROWS).toPandas()
        borders = np.quantile(_margins(few.to_numpy(dtype=float), trees), np.arange(1, ranges) / ranges, axis=0)

    def pack(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            up, packed = pdf["label"].to_numpy() == 1, []
            for i, margins in enumerate(_margins(pdf[cols].to_numpy(dtype=float), trees).T):
                part = np.searchsorted(borders[:, i], margins)
                packed += [(i + 1, p, margins[part == p].tobytes(), up[part == p].tobytes()) for p in np.unique(part)]
            yield pd.DataFrame(packed, columns=["round", "part", "margins", "up"])

    packed = spread(validation).select(*cols, "label").mapInPandas(pack, "round int, part int, margins binary, up binary")
    parts = packed.groupBy("round", "part").applyInPandas(_count_wins, "round int, part int, ups bigint, downs bigint, wins double")
    lower = Window.partitionBy("round").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("below", F.coalesce(F.sum("downs").over(lower), F.lit(0)))
    return parts.groupBy("round").agg(F.expr("try_divide(sum(wins + ups * below), sum(ups) * sum(downs)) AS auc"))


def best_iteration(validation: DataFrame, model_path: str, patience: int = PATIENCE) -> DataFrame:
    """Best round by validation AUC, stopping after ``patience`` rounds without gain."""
    return stopping_round(staged_auc(validation, model_path), patience)


def stopping_round(auc: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """The best round, and the one at which growth ends, from the AUC of each round."""
    w = Window.orderBy("round").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = F.max(F.struct(F.coalesce(F.col("auc"), F.lit(-1.0)), -F.col("round"))).over(w)
    a = auc.withColumn("_best", best)
    a = a.withColumns({"best_round": -F.col("_best.col2"), "best_auc": F.col("_best.col1")})
    a = a.withColumn("_stale", F.col("round") - F.col("best_round"))
    every = Window.partitionBy()
    a = a.withColumns({
        "rounds_trained": F.max("round").over(every),
        "stopped_at": F.coalesce(F.min(F.when(F.col("_stale") >= patience, F.col("round"))).over(every),
                                 F.max("round").over(every)),
    })
    return a.filter(F.col("round") == F.col("stopped_at")).select(
        F.col("best_round").cast("int"), "best_auc", F.col("stopped_at").cast("int"),
        F.col("rounds_trained").cast("int"), (F.col("_stale") >= patience).alias("stopped"))


def score_panel(rows: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Raw probability of UP per row and the 0.5 threshold."""
    scored = model.transform(_assemble(rows))
    p = vector_to_array(F.col("probability")).getItem(1)
    return scored.select("ticker", "date", p.alias("prob_up")).withColumn(
        "predicted", (F.col("prob_up") >= 0.5).cast("int"))


def feature_importance(model_path: str, spark: SparkSession) -> DataFrame:
    """Split counts per feature over all trees, zeros included, ranked."""
    nodes = tree_table(model_path, spark).filter(F.col("left") >= 0)
    counts = nodes.groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(FEATURE_COLUMNS)], "feature int, name string")
    j = names.join(counts, "feature", "left").select(
        "feature", "name", F.coalesce(F.col("splits"), F.lit(0)).cast("bigint").alias("splits"))
    w = Window.orderBy(F.col("splits").desc(), F.col("feature").asc())
    return j.select(F.col("name").alias("feature"), "splits", F.row_number().over(w).cast("int").alias("rank"))


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model cut to its first ``rounds`` rounds, which equals one fitted with so many."""
    jvm, grown = SparkSession.active().sparkContext._jvm, model._java_obj
    return GBTClassificationModel(jvm.org.apache.spark.ml.classification.GBTClassificationModel(
        grown.uid(), grown.trees()[:rounds], grown.treeWeights()[:rounds], grown.numFeatures(), grown.numClasses()))


def fit_with_early_stopping(rows: DataFrame, grown_on: DataFrame, validation: DataFrame, probe: str, max_rounds: int = MAX_ROUNDS,
                            patience: int = PATIENCE, first_pass: int = PATIENCE + 20) -> tuple[GBTClassificationModel, int]:
    """Find the best number of rounds on ``validation`` and give the model of ``rows`` with it.

    The trees that are judged are grown on ``grown_on``. They are saved under
    ``probe``, from which any machine can score them.
    """
    trained = min(max_rounds, max(first_pass, 1))
    while True:
        full = fit_trees(grown_on, trained)
        full.write().overwrite().save(probe)
        stop = best_iteration(validation, probe, patience).first()
        if stop is None or stop["stopped"] or trained >= max_rounds:
            break
        trained = min(max_rounds, trained * 2)
    rounds = int(stop["best_round"]) if stop is not None else trained
    return (first_rounds(full, rounds) if rows is grown_on else fit_trees(rows, rounds)), rounds


def train_direction_model(panel: DataFrame, model_dir: str, max_rounds: int = MAX_ROUNDS,
                          patience: int = PATIENCE, first_pass: int = PATIENCE + 20) -> DataFrame:
    """Fit, early-stop, calibrate and save the model; returns the manifest row.

    ``panel`` holds finite feature rows with ``split`` ('train' or 'test')
    and ``split_date``. The test rows drive early stopping and calibration.
    Boosting is deterministic for a seed, so the rounds are grown in passes
    (``first_pass``, then doubling up to ``max_rounds``) until the validation
    AUC has not improved for ``patience`` rounds; the model is then cut to
    the best round count.
    """
    spark = panel.sparkSession
    train = panel.filter(F.col("split") == "train")
    test = panel.filter(F.col("split") == "test")
    probe = f"{model_dir}/probe"
    model, rounds = fit_with_early_stopping(train, train, test, probe, max_rounds, patience, first_pass)
    gbt_path = f"{model_dir}/gbt"
    model.write().overwrite().save(gbt_path)

    # Calibration and metrics read the scores many times, so every row is scored once and stored.
    scores = f"{model_dir}/scores"
    score_panel(panel, model).join(panel.select("ticker", "date", "label", "split"), ["ticker", "date"]).write.mode("overwrite").parquet(scores)
    scored = spark.read.parquet(scores)
    scored_train, scored_test = scored.filter("split = 'train'"), scored.filter("split = 'test'")
    calib = fit_calibration(scored_test).first()
    a, b = float(calib["a"]), float(calib["b"])
    cal = apply_calibration(scored_test, a, b).join(scored_test.select("ticker", "date", "label"), ["ticker", "date"])
    cal = cal.select("label", F.col("prob_cal").alias("prob_up"), F.col("predicted_cal").alias("predicted"),
                     F.lit("test").alias("split"))
    train_auc = roc_auc(scored_train).select("auc")
    test_auc = roc_auc(cal).select("auc")
    test_metrics = binary_metrics(confusion_matrix(cal))
    counts = panel.groupBy().agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.max("split_date").alias("split_date"),
    )
    manifest = (
        counts.select(
            "split_date", F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"),
            F.array(*[F.lit(c) for c in FEATURE_COLUMNS]).alias("feature_cols"),
            F.lit(rounds).cast("int").alias("rounds"),
            F.lit(_scalar(train_auc, "auc")).cast("double").alias("train_auc"),
            F.lit(_scalar(test_auc, "auc")).cast("double").alias("test_auc"),
            F.lit(a).alias("calib_a"), F.lit(b).alias("calib_b"),
        )
    )
    m = test_metrics.first()
    extra = {k: (float(m[k]) if m is not None else None)
             for k in ["accuracy", "balanced_accuracy", "precision", "recall", "f1"]}
    stored = manifest.withColumn("metrics", F.struct(*[F.lit(v).cast("double").alias(k) for k, v in extra.items()]))
    stored.coalesce(1).write.mode("overwrite").json(f"{model_dir}/manifest")
    feature_importance(gbt_path, spark).coalesce(1).write.mode("overwrite").parquet(f"{model_dir}/importance")
    return read_manifest(spark, model_dir)


def _scalar(df: DataFrame, c: str):
    r = df.first()
    return None if r is None or r[c] is None else float(r[c])


MANIFEST_SCHEMA = T.StructType([
    T.StructField("split_date", T.DateType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("rounds", T.IntegerType()), T.StructField("train_auc", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType()), T.StructField("calib_a", T.DoubleType()),
    T.StructField("calib_b", T.DoubleType()),
    T.StructField("metrics", T.StructType([T.StructField(k, T.DoubleType()) for k in
                                           ["accuracy", "balanced_accuracy", "precision", "recall", "f1"]])),
])


def read_manifest(spark: SparkSession, model_dir: str, with_metrics: bool = False) -> DataFrame:
    m = spark.read.schema(MANIFEST_SCHEMA).json(f"{model_dir}/manifest")
    return m if with_metrics else m.drop("metrics")


def load_model(model_dir: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(f"{model_dir}/gbt")


def evaluate_direction_model(spark: SparkSession, model_dir: str, scored_test: DataFrame) -> DataFrame:
    """Stored against recomputed test metrics of a reloaded model.

    ``scored_test`` holds the reloaded model's raw scores of the rows dated
    after the stored split date, with their labels.
    """
    manifest = read_manifest(spark, model_dir, with_metrics=True)
    s = scored_test.withColumn("split", F.lit("test"))
    auc = roc_auc(s).select("auc")
    bm = binary_metrics(confusion_matrix(s)).drop("split")
    n = s.agg(F.count(F.lit(1)).cast("double").alias("test_rows"))
    re = n.unionByName(auc.select(F.lit(None).cast("double").alias("test_rows"), "auc"), allowMissingColumns=True)
    re = re.unionByName(bm, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["test_rows", "auc", "accuracy", "balanced_accuracy", "precision", "recall", "f1"]]
    )
    st = manifest.select(
        F.col("test_rows").cast("double").alias("test_rows"), F.col("test_auc").alias("auc"),
        *[F.col(f"metrics.{k}").alias(k) for k in ["accuracy", "balanced_accuracy", "precision", "recall", "f1"]],
    )
    names = ["test_rows", "auc", "accuracy", "balanced_accuracy", "precision", "recall", "f1"]
    stack = ", ".join(f"'{k}', `{k}`" for k in names)
    st_long = st.selectExpr(f"stack({len(names)}, {stack}) as (metric, stored)")
    re_long = re.selectExpr(f"stack({len(names)}, {stack}) as (metric, recomputed)")
    return re_long.join(st_long, "metric", "left").select("metric", "stored", "recomputed")


def both_classes_predicted(scored: DataFrame) -> DataFrame:
    """One row: whether the scores contain at least one UP and one DOWN prediction."""
    return scored.agg(
        ((F.count_if(F.col("predicted") == 1) > 0) & (F.count_if(F.col("predicted") == 0) > 0)).alias("both_classes")
    )


def predict_direction(tickers: DataFrame, vectors: DataFrame, model: GBTClassificationModel | None) -> DataFrame:
    """Direction, confidence, horizon and market per ticker, with a safe default.

    ``vectors`` holds ``ticker, features`` (the ordered feature array).
    Without a model or a feature row the answer is DOWN at 0.5, market unknown.
    """
    t = tickers.select("ticker")
    if model is None:
        return t.select(
            "ticker", F.lit("DOWN").alias("direction"), F.lit(0.5).alias("confidence"),
            F.lit(HORIZON).alias("horizon"), F.lit("unknown").alias("market"), F.lit("no model").alias("status"))
    v = vectors.select("ticker", array_to_vector(F.col("features")).alias("features"))
    scored = model.transform(v).select("ticker", vector_to_array(F.col("probability")).getItem(1).alias("_p"))
    j = t.join(scored, "ticker", "left")
    p = F.col("_p")
    has = p.isNotNull()
    return j.select(
        "ticker",
        F.when(has & (p >= 0.5), "UP").otherwise("DOWN").alias("direction"),
        F.when(has, round_half_even(F.greatest(p, 1 - p), 3)).otherwise(F.lit(0.5)).alias("confidence"),
        F.lit(HORIZON).alias("horizon"),
        F.when(has, market_of(F.col("ticker"))).otherwise(F.lit("unknown")).alias("market"),
        F.when(has, F.lit("ok")).otherwise(F.lit("insufficient history")).alias("status"),
    )
