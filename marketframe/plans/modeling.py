"""Jobs of the direction model: split, weights, training, scoring and serving.

The trained model lives in the shared work folder of the data folder it was
trained on; later jobs (scoring, evaluation, importances, predictions) load
it from there and train it first only when it is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.functions.columns import FEATURE_COLUMNS
from marketframe.operators import evaluation as ev
from marketframe.operators import features as feat
from marketframe.operators import model as mdl
from marketframe.operators import walk_forward as wf
from marketframe.plans import inputs as inp
from marketframe.plans.market import latest_features, panel_table
from marketframe.session import fresh_work_path, path_exists
from marketframe.sources.tables import require_columns

# Round ceiling and patience of the registered training job.
JOB_MAX_ROUNDS = 1000
JOB_PATIENCE = 100


def time_split(spark: SparkSession, base_dir: str, frac: float = 0.8, split_date=None) -> DataFrame:
    return ev.time_split(panel_table(spark, base_dir), frac, split_date)


def split_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Finite feature rows with their split (the split is taken before the finite filter)."""
    panel = panel_table(spark, base_dir)
    return ev.add_split(feat.drop_nonfinite(panel), ev.split_days(panel))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.class_weights(split_panel(spark, base_dir).filter(F.col("split") == "train"))


def model_dir(spark: SparkSession, base_dir: str, max_rounds: int = JOB_MAX_ROUNDS,
              patience: int = JOB_PATIENCE) -> str:
    return inp.data_work_dir(spark, base_dir, f"model-r{max_rounds}-p{patience}")


def ensure_model(spark: SparkSession, base_dir: str, max_rounds: int = JOB_MAX_ROUNDS,
                 patience: int = JOB_PATIENCE) -> str:
    """The folder of a trained model, training it first when it is missing."""
    d = model_dir(spark, base_dir, max_rounds, patience)
    if not path_exists(spark, f"{d}/manifest/_SUCCESS"):
        panel = split_panel(spark, base_dir)
        staged = inp.data_work_dir(spark, base_dir, "split_panel")
        panel.write.mode("overwrite").parquet(staged)
        mdl.train_direction_model(spark.read.parquet(staged), d, max_rounds, patience)
    return d


def train_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return mdl.read_manifest(spark, ensure_model(spark, base_dir))


def score_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    d = ensure_model(spark, base_dir)
    return mdl.score_panel(feat.drop_nonfinite(panel_table(spark, base_dir)), mdl.load_model(d))


def evaluate_direction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the model first if this data folder has none, then check and evaluate the saved one."""
    return evaluate_saved_model(spark, ensure_model(spark, base_dir), panel_table(spark, base_dir))


def evaluate_saved_model(spark: SparkSession, d: str, panel: DataFrame) -> DataFrame:
    """Stored against recomputed metrics of the model in folder ``d``.

    Fails when the model or one of its feature columns is missing. Whether both
    classes are predicted is written beside the model.
    """
    for c in ["gbt", "manifest"]:
        if not path_exists(spark, f"{d}/{c}"):
            raise FileNotFoundError(f"the saved model is missing {c} under {d}")
    require_columns(panel, FEATURE_COLUMNS, "the feature panel")
    split_date = mdl.read_manifest(spark, d).first()["split_date"]
    panel = feat.drop_nonfinite(panel)
    test = panel.filter(F.col("date") > F.lit(split_date))
    scored = mdl.score_panel(test, mdl.load_model(d)).join(test.select("ticker", "date", "label"), ["ticker", "date"])
    mdl.both_classes_predicted(scored).write.parquet(inp.new_run(f"{d}/both_classes"))
    return mdl.evaluate_direction_model(spark, d, scored)


def best_iteration(spark: SparkSession, base_dir: str) -> DataFrame:
    d = ensure_model(spark, base_dir)
    test = spark.read.parquet(inp.data_work_dir(spark, base_dir, "split_panel")).filter(F.col("split") == "test")
    return mdl.best_iteration(test, f"{d}/probe", JOB_PATIENCE)


def staged_validation_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validation AUC after every boosting round up to the one at which growth ends."""
    d = ensure_model(spark, base_dir)
    test = spark.read.parquet(inp.data_work_dir(spark, base_dir, "split_panel")).filter(F.col("split") == "test")
    auc = mdl.staged_auc(test, f"{d}/probe").checkpoint()
    return auc.join(F.broadcast(mdl.stopping_round(auc, JOB_PATIENCE).select("stopped_at")), F.col("round") <= F.col("stopped_at")).select("round", "auc")


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    d = ensure_model(spark, base_dir)
    return spark.read.parquet(f"{d}/importance")


def predict_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    d = model_dir(spark, base_dir)
    model = mdl.load_model(d) if path_exists(spark, f"{d}/gbt") else None
    vectors = feat.feature_vector(latest_features(spark, base_dir))
    return mdl.predict_direction(inp.tickers(spark, base_dir), vectors, model)


def predict_direction_trained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predictions with the model trained first when missing."""
    ensure_model(spark, base_dir)
    return predict_direction(spark, base_dir)


def walk_forward_evaluation(spark: SparkSession, base_dir: str, max_rounds: int = JOB_MAX_ROUNDS, patience: int = JOB_PATIENCE) -> DataFrame:
    """How well the direction model would have predicted each past year from earlier data alone."""
    known = wf.label_dates(inp.bars(spark, base_dir))
    rows = feat.drop_nonfinite(panel_table(spark, base_dir)).join(known, ["ticker", "date"])
    work = fresh_work_path(spark, "walk-forward")
    rows.write.parquet(f"{work}/rows")
    return wf.walk_forward(spark.read.parquet(f"{work}/rows"), work, max_rounds, patience)
