"""Time split, class weights and metrics of scored panels.

A scored panel has ``split``, ``label`` (1 = UP, 0 = DOWN), ``prob_up`` and
``predicted``. All metrics are aggregations; the exact ROC AUC avoids a
global sort by prefix-summing class counts inside score buckets and adding
per-bucket offsets from a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUC_BUCKETS = 4096


def split_days(features: DataFrame, frac: float = 0.8, split_date=None) -> DataFrame:
    """``date``, ``split`` and ``split_date``: rows up to the date at position floor(frac*N) of the sorted row dates train.

    Only per-date counts (one row per calendar day) are ordered, so the
    split date is found on a table bounded by the calendar.
    """
    per_day = features.groupBy("date").agg(F.count(F.lit(1)).alias("_c"))
    if split_date is None:
        run = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        every = Window.partitionBy()
        days = per_day.withColumns({"_cum": F.sum("_c").over(run), "_n": F.sum("_c").over(every)})
        first_past = F.when(F.col("_cum") > F.floor(F.col("_n") * frac), F.col("date"))
        days = days.select("date", F.min(first_past).over(every).alias("split_date"))
    else:
        days = per_day.select("date", F.lit(split_date).cast("date").alias("split_date"))
    return days.select("date", F.when(F.col("date") <= F.col("split_date"), "train").otherwise("test").alias("split"), "split_date")


def add_split(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows with the split of their date; they stay where they are, as the days are few."""
    return rows.join(F.broadcast(days), "date").select(*rows.columns, "split", "split_date")


def time_split(features: DataFrame, frac: float = 0.8, split_date=None) -> DataFrame:
    """Each row's key with its split by time."""
    return add_split(features.select("ticker", "date"), split_days(features, frac, split_date))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights: DOWN rows weigh 1, UP rows weigh down/up."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    counts = counts.withColumns({
        "_up": F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).over(w),
        "_down": F.sum(F.when(F.col("label") == 0, F.col("rows")).otherwise(0)).over(w),
    })
    weight = F.when(F.col("label") == 0, F.lit(1.0)).otherwise(F.col("_down") / F.col("_up"))
    return counts.select(F.col("label").cast("int"), F.col("rows").cast("bigint"), weight.alias("weight"))


def roc_auc(scored: DataFrame, by: str = "split", score: str = "prob_up") -> DataFrame:
    """Exact area under the ROC curve per group, ties counting half.

    The per-score class counts feed three branches (range, bucket offsets and
    in-bucket prefixes), so pass a materialized scored table.
    """
    s = F.col(score).cast("double")
    per = scored.groupBy(by, s.alias("_s")).agg(
        F.count_if(F.col("label") == 1).alias("_pos"),
        F.count_if(F.col("label") == 0).alias("_neg"),
    )
    rng = per.groupBy(by).agg(F.min("_s").alias("_lo"), F.max("_s").alias("_hi"))
    per = per.join(F.broadcast(rng), by)
    lo, hi = F.col("_lo"), F.col("_hi")
    per = per.withColumn(
        "_b",
        F.when(hi > lo, F.least(F.floor((F.col("_s") - lo) / (hi - lo) * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)))
        .otherwise(F.lit(0)).cast("int"),
    )
    buckets = per.groupBy(by, "_b").agg(F.sum("_neg").alias("_bneg"))
    wb = Window.partitionBy(by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("_before", F.coalesce(F.sum("_bneg").over(wb), F.lit(0)))
    wi = Window.partitionBy(by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_inside", F.coalesce(F.sum("_neg").over(wi), F.lit(0)))
    per = per.join(buckets.select(by, "_b", "_before"), [by, "_b"])
    contrib = F.col("_pos") * (F.col("_before") + F.col("_inside") + F.col("_neg") / 2.0)
    agg = per.groupBy(by).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"), F.sum(contrib).alias("_num"),
    )
    p, n = F.col("positives"), F.col("negatives")
    return agg.select(
        by, p.cast("bigint").alias("positives"), n.cast("bigint").alias("negatives"),
        F.when((p > 0) & (n > 0), F.col("_num") / (p * n)).alias("auc"),
    )


def confusion_matrix(scored: DataFrame, by: str = "split", predicted: str = "predicted") -> DataFrame:
    y, p = F.col("label"), F.col(predicted)
    return scored.groupBy(by).agg(
        F.count_if((y == 0) & (p == 0)).cast("bigint").alias("tn"),
        F.count_if((y == 0) & (p == 1)).cast("bigint").alias("fp"),
        F.count_if((y == 1) & (p == 0)).cast("bigint").alias("fn"),
        F.count_if((y == 1) & (p == 1)).cast("bigint").alias("tp"),
    )


def _ratio(num, den):
    return F.when(den != 0, num / den).otherwise(F.lit(0.0))


def binary_metrics(cm: DataFrame, by: str = "split") -> DataFrame:
    """Accuracy, balanced accuracy and UP-class precision, recall and F1."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ["tn", "fp", "fn", "tp"])
    recall = _ratio(tp, tp + fn)
    spec = _ratio(tn, tn + fp)
    prec = _ratio(tp, tp + fp)
    m = cm.select(by, _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                  ((recall + spec) / 2).alias("balanced_accuracy"), prec.alias("precision"), recall.alias("recall"))
    return m.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def classification_report(cm: DataFrame, by: str = "split") -> DataFrame:
    """Per class precision, recall, F1 and support, with macro and weighted averages."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ["tn", "fp", "fn", "tp"])
    s = cm.select(
        by,
        _ratio(tn, tn + fn).alias("p0"), _ratio(tn, tn + fp).alias("r0"), (tn + fp).alias("s0"),
        _ratio(tp, tp + fp).alias("p1"), _ratio(tp, tp + fn).alias("r1"), (tp + fn).alias("s1"),
    )
    s = s.withColumns({
        "f0": _ratio(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0")),
        "f1": _ratio(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1")),
    })
    tot = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return _ratio(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), tot)

    def row(name, p, r, f, support):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                        support.alias("support"))

    rows = F.array(
        row("DOWN", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("UP", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, tot),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), tot),
    )
    e = s.select(by, F.explode(rows).alias("r"))
    return e.select(by, "r.class", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))


def prediction_distribution(scored: DataFrame, by: str = "split") -> DataFrame:
    """Rows per predicted class, their share of the group and mean confidence."""
    g = scored.groupBy(by, "predicted").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("prob_up") - 0.5) + 0.5).alias("mean_confidence"),
    )
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(by))
    return g.select(
        by, F.when(F.col("predicted") == 1, "UP").otherwise("DOWN").alias("predicted"),
        F.col("rows").cast("bigint"), share.alias("share"), "mean_confidence",
    )


def quality_gate(auc: DataFrame, cm: DataFrame, by: str = "split", test_value: str = "test") -> DataFrame:
    """Grade the test AUC for training and evaluation readiness; check both classes are predicted."""
    a = auc.filter(F.col(by) == test_value).select("auc", F.lit(None).cast("bigint").alias("_p1"),
                                                    F.lit(None).cast("bigint").alias("_p0"))
    c = cm.filter(F.col(by) == test_value).select(
        F.lit(None).cast("double").alias("auc"), (F.col("tp") + F.col("fp")).alias("_p1"),
        (F.col("tn") + F.col("fn")).alias("_p0"))
    one = a.unionByName(c).agg(F.max("auc").alias("test_auc"), F.sum("_p1").alias("_p1"), F.sum("_p0").alias("_p0"))
    t = F.col("test_auc")
    return one.select(
        "test_auc",
        F.when(t > 0.54, "ready").when(t > 0.52, "acceptable").otherwise("poor").alias("training_grade"),
        F.when(t > 0.56, "good").when(t > 0.54, "acceptable").otherwise("needs work").alias("evaluation_grade"),
        F.coalesce(t > 0.54, F.lit(False)).alias("ready"),
        F.coalesce((F.col("_p1") > 0) & (F.col("_p0") > 0), F.lit(False)).alias("both_classes"),
    )


def sample_predictions(scored: DataFrame, n: int = 20, seed: int = 42, test_value: str = "test") -> DataFrame:
    """A seeded sample of test rows: the same rows for the same seed and input.

    Rows are ranked by a hash of their key and the seed, a top-n that needs
    no full sort.
    """
    t = scored.filter(F.col("split") == test_value)
    key = F.xxhash64(F.col("ticker"), F.col("date"), F.lit(seed))
    picked = t.withColumn("_h", key).orderBy("_h", "ticker", "date").limit(n)
    pred = F.when(F.col("predicted") == 1, "UP").otherwise("DOWN")
    act = F.when(F.col("label") == 1, "UP").otherwise("DOWN")
    return picked.select("ticker", "date", "prob_up", pred.alias("predicted"), act.alias("actual"),
                         (pred == act).alias("correct"))


def calibration_input(p) -> F.Column:
    """The logit-like input of the sigmoid calibration."""
    return F.log(p / (1 - p + 1e-8))


def apply_calibration(scored: DataFrame, a: float = -1.7880, b: float = 0.0298) -> DataFrame:
    """Sigmoid calibration of prob_up, then the 0.5 threshold."""
    x = calibration_input(F.col("prob_up"))
    cal = 1.0 / (1.0 + F.exp(F.lit(a) * x + F.lit(b)))
    return scored.select("ticker", "date", "prob_up", cal.alias("prob_cal")).withColumn(
        "predicted_cal", (F.col("prob_cal") >= 0.5).cast("int"))


def calibration_loss(scored: DataFrame, a: float, b: float) -> DataFrame:
    x = calibration_input(F.col("prob_up"))
    p = 1.0 / (1.0 + F.exp(F.lit(a) * x + F.lit(b)))
    y = F.col("label")
    ll = y * F.log(p + 1e-8) + (1 - y) * F.log(1 - p + 1e-8)
    return scored.agg((-F.avg(ll)).alias("log_loss"))


def fit_calibration(test_scored: DataFrame, max_iter: int = 100) -> DataFrame:
    """Platt scaling fitted by unregularised logistic regression on x.

    The model ``1/(1+exp(a*x+b))`` is a logistic regression with weight
    ``-a`` and intercept ``-b``; the fit is distributed like any MLlib model.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = test_scored.select(calibration_input(F.col("prob_up")).alias("x"), F.col("label").cast("double"))
    rows = rows.filter(F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") < float("inf")))
    vec = VectorAssembler(inputCols=["x"], outputCol="features").transform(rows)
    lr = LogisticRegression(regParam=0.0, elasticNetParam=0.0, maxIter=max_iter, tol=1e-12,
                            standardization=False, fitIntercept=True)
    m = lr.fit(vec)
    a, b = -float(m.coefficients[0]), -float(m.intercept)
    loss = calibration_loss(test_scored, a, b)
    return loss.select(F.lit(a).alias("a"), F.lit(b).alias("b"), "log_loss")
