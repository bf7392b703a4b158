"""Training presets: fit, tune thresholds, compare, save the winner and log runs.

Three presets share one evaluation path (``operators.evaluation``):

* grouped: leak-free patient split; logistic regression on features scaled to
  unit train deviation, and a random forest; thresholds 0.05 to 0.95.
* balanced: exact stratified split; standardized numeric features and
  null-aware one-hot blocks; class-weighted logistic regression, random
  forest and decision tree, Gaussian naive Bayes, and gradient-boosted trees
  tuned by a stratified 3-fold grid search; thresholds 0.10 to 0.90.
* numeric: random row split on the numeric features only; logistic
  regression, random forest and boosted trees compared by ROC-AUC.

Every statistic is fitted on training rows only. Thresholds are tuned on the
test rows, so the reported F1 is optimistic.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import evaluation as ev
from carelake.operators import preparation as prep
from carelake.operators import splits
from carelake.operators.boosting import held_out_f1
from carelake.operators.models import Bundle, estimator, explicit_params, first_trees, positive_probability
from carelake.operators.ranking import materialize, row_ranks
from carelake.sources.runs import log_runs
from carelake.specs import BALANCED_GRID, GOLD_NUMERIC, GROUPED_GRID, LABEL, MODEL_ORDER

GROUPED_LEADERBOARD = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("threshold", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()), T.StructField("pr_auc", T.DoubleType()),
    T.StructField("train_rows", T.LongType()), T.StructField("test_rows", T.LongType()),
    T.StructField("is_winner", T.BooleanType()),
])

BALANCED_LEADERBOARD = T.StructType([
    f if f.name != "pr_auc" else T.StructField("average_precision", T.DoubleType()) for f in GROUPED_LEADERBOARD.fields
])

NUMERIC_LEADERBOARD = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()), T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()), T.StructField("is_winner", T.BooleanType()),
])

BALANCED_ORDER = ("logistic_regression", "random_forest", "decision_tree", "gaussian_nb", "gradient_boosting")
NUMERIC_ORDER = ("logistic_regression", "random_forest", "gradient_boosting")

# Boosted-tree search space: rounds, depth and learning rate.
BOOSTED_GRID = {"maxIter": (100, 200), "maxDepth": (3, 5), "stepSize": (0.05, 0.1)}


def _grid_text(grid: tuple[int, int]) -> str:
    return f"{grid[0] / 100:.2f}:{grid[1] / 100:.2f}:0.01"


def _winner(rows: list[dict], metric: str, order: Sequence[str], require_positive: bool = False) -> str | None:
    """Highest ``metric``, earlier in ``order`` on ties; with ``require_positive`` none when all are 0."""
    rank = {m: i for i, m in enumerate(order)}
    best = None
    for r in sorted(rows, key=lambda r: rank.get(r["model_name"], len(order))):
        v = r.get(metric) or 0.0
        if (v > 0 or not require_positive) and (best is None or v > (best.get(metric) or 0.0)):
            best = r
    return best["model_name"] if best else None


def _score_test(models: dict[str, PipelineModel], test: DataFrame) -> DataFrame:
    parts = [m.transform(test).select(F.lit(name).alias("model_name"), positive_probability().alias("score"),
                                      F.col("label").cast("int").alias("label"))
             for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _report(models: dict[str, PipelineModel], test: DataFrame, grid) -> dict[str, dict]:
    scored = _score_test(models, test).persist(StorageLevel.MEMORY_AND_DISK)  # read by the sweep and by the curves
    report = {r["model_name"]: r.asDict() for r in ev.evaluation_report(scored, ["model_name"], grid).collect()}
    scored.unpersist()
    return report


def _log(spark, runs_path, experiment, board: list[dict], params: dict, durations: dict, extra: dict) -> None:
    if not runs_path:
        return
    runs = []
    for r in board:
        metrics = {k: v for k, v in r.items() if k not in ("model_name", "is_winner") and v is not None}
        runs.append({"model_name": r["model_name"], "params": {**params[r["model_name"]], **extra},
                     "metrics": metrics, "duration_s": durations[r["model_name"]]})
    log_runs(spark, runs_path, experiment, runs)


class TrainedPreset:
    """A preset's leaderboard plus the fitted bundles by model name."""

    def __init__(self, leaderboard: DataFrame, bundles: dict[str, Bundle], winner: str | None):
        self.leaderboard = leaderboard
        self.bundles = bundles
        self.winner = winner

    @property
    def winning_bundle(self) -> Bundle | None:
        return self.bundles.get(self.winner) if self.winner else None


def _finish(spark, board, schema, bundles, winner, bundle_path):
    for r in board:
        r["is_winner"] = r["model_name"] == winner
    if winner and bundle_path:
        bundles[winner].save(spark, bundle_path)
    return TrainedPreset(spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in board], schema),
                         bundles, winner)


def train_grouped(gold: DataFrame, bundle_path: str | None = None, runs_path: str | None = None,
                  experiment: str = "readmission_grouped", grid: tuple[int, int] = GROUPED_GRID,
                  forest_trees: int = 100) -> TrainedPreset:
    """Patient split; logistic regression (100 iterations, L2 0.1, unit-variance inputs) and a random forest."""
    spark = gold.sparkSession
    data = splits.split_by_group(gold).withColumn("label", F.col(LABEL).cast("double"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where("is_train")
    preparation = prep.assembled_pipeline().fit(train)
    prepared = preparation.transform(data).select("hadm_id", "is_train", "label", "features")
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    ptrain, ptest = prepared.where("is_train"), prepared.where("NOT is_train")
    sizes = splits.split_sizes(prepared).first()

    durations, params, heads = {}, {}, {}
    start = time.time()
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True).fit(ptrain)
    lr_est = estimator("logistic", features="scaled", maxIter=100, regParam=0.1, elasticNetParam=0.0)
    lr = lr_est.fit(scaler.transform(ptrain))
    heads["logistic_regression"] = PipelineModel(stages=[scaler, lr])
    durations["logistic_regression"], params["logistic_regression"] = time.time() - start, explicit_params(lr_est)
    start = time.time()
    rf_est = estimator("forest", numTrees=forest_trees, seed=42)
    heads["random_forest"] = PipelineModel(stages=[rf_est.fit(ptrain)])
    durations["random_forest"], params["random_forest"] = time.time() - start, explicit_params(rf_est)

    start = time.time()
    report = _report(heads, ptest, grid)
    share = (time.time() - start) / len(heads)
    board = []
    for name in heads:
        r = report[name]
        board.append({"model_name": name, "threshold": r["threshold"], "accuracy": r["accuracy"],
                      "precision": r["precision"], "recall": r["recall"], "f1": r["f1"], "roc_auc": r["roc_auc"],
                      "pr_auc": r["pr_auc"], "train_rows": sizes["train"], "test_rows": sizes["test"]})
        durations[name] += share
    winner = _winner(board, "f1", MODEL_ORDER)
    bundles = {n: Bundle(PipelineModel(stages=preparation.stages + h.stages), report[n]["threshold"], n)
               for n, h in heads.items()}
    _log(spark, runs_path, experiment, board, params, durations, {"split": "patient_hash", "threshold_grid": _grid_text(grid)})
    out = _finish(spark, board, GROUPED_LEADERBOARD, bundles, winner, bundle_path)
    prepared.unpersist()
    data.unpersist()
    return out


def stratified_folds(df: DataFrame, label: str = "label", id_col: str = "hadm_id", folds: int = 3,
                     seed: int = 42, out: str = "fold") -> DataFrame:
    """Fold = position within the row's class (by seeded md5 digest) modulo ``folds``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:fold:"), F.col(id_col).cast("string")))
    ranked = row_ranks(df.withColumn("_digest", digest), [label], "_digest", F.coalesce(F.substring("_digest", 1, 3), F.lit("")), "_rank")
    return ranked.withColumn(out, (F.col("_rank") % folds).cast("int")).drop("_digest", "_rank")


def _positive_f1(model, held_out: DataFrame) -> float:
    c = model.transform(held_out).agg(
        F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("prediction") == 1) & (F.col("label") != 1)).alias("fp"),
        F.count_if((F.col("prediction") != 1) & (F.col("label") == 1)).alias("fn")).first()
    den = 2 * c["tp"] + c["fp"] + c["fn"]
    return 2 * c["tp"] / den if den else 0.0


def _fit_each(parts, settings: list[dict], seed: int, parallelism: int) -> list[list[float]]:
    """F1 per setting and fold from one MLlib fit per fold and setting of the other parameters.

    The fits are independent sequences of small Spark jobs and are submitted
    together from a thread pool.
    """
    from concurrent.futures import ThreadPoolExecutor

    rounds = list(dict.fromkeys(s["maxIter"] for s in settings))

    def run(task) -> dict[int, float]:
        rest, k = task
        fit_part, held_out = parts[k]
        model = estimator("boosted", seed=seed, maxIter=max(rounds), **dict(rest)).fit(fit_part)
        return {n: _positive_f1(first_trees(model, n), held_out) for n in rounds}

    others = [tuple((n, v) for n, v in s.items() if n != "maxIter") for s in settings]
    tasks = [(rest, k) for rest in dict.fromkeys(others) for k in range(len(parts))]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        scores = dict(zip(tasks, pool.map(run, tasks)))
    return [[scores[rest, k][s["maxIter"]] for k in range(len(parts))] for s, rest in zip(settings, others)]


def _fit_together(parts, settings: list[dict]) -> list[list[float]]:
    """F1 per setting and fold with the trees of all of them grown in the same jobs."""
    keys = [(s["maxDepth"], s["stepSize"], s["maxIter"]) for s in settings]
    scores = held_out_f1(parts, list(dict.fromkeys(k[:2] for k in keys)), sorted({k[2] for k in keys}))
    return [[scores[*key, k] for k in range(len(parts))] for key in keys]


def tune_boosted(train: DataFrame, grid: dict = BOOSTED_GRID, folds: int = 3, seed: int = 42,
                 parallelism: int = 12, prepare=None):
    """Grid search for boosted trees by mean positive-class F1 over stratified folds; refit the best.

    ``train`` holds ``label`` and either ``features`` or the raw columns that
    ``prepare`` (a function fitting a feature pipeline on a DataFrame) turns
    into ``features``; with ``prepare`` the preparation is fitted on each
    fold's training part only, as in a pipeline search.

    A model of many rounds contains the model of fewer rounds as its first
    trees, so only the largest number of rounds is fitted per depth and rate.
    A grid of rounds, depths and rates is fitted together
    (``operators.boosting``); one with other parameters takes an MLlib fit for
    each fold and setting. Ties go to the earlier setting. Returns (best model
    refitted on all of ``train``, list of (setting, mean F1)).
    """
    from itertools import product

    names = list(grid)
    settings = [dict(zip(names, values)) for values in product(*[grid[n] for n in names])]
    data = materialize(stratified_folds(train, folds=folds, seed=seed))
    parts = []
    for k in range(folds):
        fit_part, held_out = data.where(F.col("fold") != k), data.where(F.col("fold") == k)
        if prepare is not None:
            model = prepare(fit_part)
            fit_part, held_out = model.transform(fit_part), model.transform(held_out)
        parts.append((materialize(fit_part.select("label", "features")), materialize(held_out.select("label", "features"))))
    together = set(names) == {"maxIter", "maxDepth", "stepSize"}
    scores = _fit_together(parts, settings) if together else _fit_each(parts, settings, seed, parallelism)
    means = [sum(s) / folds for s in scores]
    best = max(range(len(settings)), key=lambda i: (means[i], -i))
    full = prepare(data).transform(data) if prepare is not None else data
    model = estimator("boosted", seed=seed, **settings[best]).fit(materialize(full.select("label", "features")))
    return model, list(zip(settings, means))


def train_balanced(gold: DataFrame, bundle_path: str | None = None, runs_path: str | None = None,
                   experiment: str = "readmission_balanced", grid: tuple[int, int] = BALANCED_GRID,
                   boosted_grid: dict = BOOSTED_GRID, tree_depth: int = 10) -> TrainedPreset:
    """Stratified split; five classifiers, class-weighted where the model takes weights."""
    spark = gold.sparkSession
    _, roles = prep.training_frame(gold)
    data = splits.split_stratified(gold, label=roles.label).withColumn("label", F.col(roles.label).cast("double"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where("is_train")
    preparation = prep.fit_balanced_preparation(train, roles)
    weighted = splits.with_class_weights(data.where("is_train"), "label").select("hadm_id", "weight")
    prepared = (preparation.transform(data).select("hadm_id", "is_train", "label", "features")
                .join(weighted, on="hadm_id", how="left").persist(StorageLevel.MEMORY_AND_DISK))
    ptrain, ptest = prepared.where("is_train"), prepared.where("NOT is_train")
    sizes = splits.split_sizes(prepared).first()

    estimators = {
        "logistic_regression": estimator("logistic", weight="weight", maxIter=1000,
                                         regParam=1.0 / max(sizes["train"], 1), standardization=False),
        "random_forest": estimator("forest", weight="weight", numTrees=100, seed=42, maxDepth=tree_depth),
        "decision_tree": estimator("tree", weight="weight", seed=42, maxDepth=tree_depth),
        "gaussian_nb": estimator("gaussian_nb"),
    }
    heads, durations, params = {}, {}, {}
    for name, est in estimators.items():
        start = time.time()
        heads[name] = PipelineModel(stages=[est.fit(ptrain)])
        durations[name], params[name] = time.time() - start, explicit_params(est)
    start = time.time()
    best, results = tune_boosted(train, boosted_grid, prepare=lambda part: prep.fit_balanced_preparation(part, roles))
    heads["gradient_boosting"] = PipelineModel(stages=[best])
    durations["gradient_boosting"] = time.time() - start
    params["gradient_boosting"] = {**explicit_params(best), "search": "stratified_3_fold_f1"}

    start = time.time()
    report = _report(heads, ptest, grid)
    share = (time.time() - start) / len(heads)
    board = []
    for name in BALANCED_ORDER:
        r = report[name]
        board.append({"model_name": name, "threshold": r["threshold"], "accuracy": r["accuracy"],
                      "precision": r["precision"], "recall": r["recall"], "f1": r["f1"], "roc_auc": r["roc_auc"],
                      "average_precision": r["average_precision"], "train_rows": sizes["train"],
                      "test_rows": sizes["test"]})
        durations[name] += share
    winner = _winner(board, "f1", BALANCED_ORDER)
    bundles = {n: Bundle(PipelineModel(stages=preparation.stages + h.stages), report[n]["threshold"], n)
               for n, h in heads.items()}
    _log(spark, runs_path, experiment, board, params, durations, {"split": "stratified", "threshold_grid": _grid_text(grid)})
    out = _finish(spark, board, BALANCED_LEADERBOARD, bundles, winner, bundle_path)
    prepared.unpersist()
    data.unpersist()
    return out


def train_numeric(gold: DataFrame, bundle_path: str | None = None, runs_path: str | None = None,
                  experiment: str = "readmission_numeric", test: float = 0.2, seed: int = 42) -> TrainedPreset:
    """Random row split on numeric features; compare three models by ROC-AUC at their own 0.5 cut.

    With ``bundle_path`` the winner is saved there and every model under
    ``<bundle_path>/fitted/<name>``.
    """
    spark = gold.sparkSession
    framed, roles = prep.training_frame(gold)
    numeric = [c for c in GOLD_NUMERIC if c in framed.columns]
    assembler = VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="skip")
    usable = assembler.transform(framed.withColumn("label", F.col(roles.label)))
    data = splits.split_random(usable.select("hadm_id", "label", "features"), test, seed)
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    train, testing = data.where("is_train"), data.where("NOT is_train")
    sizes = splits.split_sizes(data).first()
    estimators = {
        "logistic_regression": estimator("logistic", maxIter=10, regParam=0.0),
        "random_forest": estimator("forest", numTrees=20, seed=seed),
        "gradient_boosting": estimator("boosted", maxIter=10, seed=seed),
    }
    heads, durations, params = {}, {}, {}
    for name, est in estimators.items():
        start = time.time()
        heads[name] = PipelineModel(stages=[est.fit(train)])
        durations[name], params[name] = time.time() - start, explicit_params(est)
    scored = _score_test(heads, testing).persist(StorageLevel.MEMORY_AND_DISK)
    areas = {r["model_name"]: r["roc_auc"] for r in ev.curve_areas(scored, ["model_name"]).collect()}
    accuracy = {r["model_name"]: r["accuracy"] for r in ev.prediction_accuracy(scored, ["model_name"]).collect()}
    scored.unpersist()
    board = [{"model_name": n, "accuracy": accuracy.get(n), "roc_auc": areas.get(n),
              "train_rows": sizes["train"], "test_rows": sizes["test"]} for n in NUMERIC_ORDER]
    winner = _winner(board, "roc_auc", NUMERIC_ORDER, require_positive=True)
    bundles = {n: Bundle(PipelineModel(stages=[assembler] + h.stages), 0.5, n) for n, h in heads.items()}
    _log(spark, runs_path, experiment, board, params, durations, {"split": "random", "threshold_grid": "none"})
    if bundle_path:
        for name, bundle in bundles.items():
            bundle.save(spark, f"{bundle_path}/fitted/{name}")
    out = _finish(spark, board, NUMERIC_LEADERBOARD, bundles, winner, bundle_path)
    data.unpersist()
    return out


def fit_logistic(train: DataFrame, max_iter: int = 100, reg: float = 0.1):
    """The grouped preset's feature preparation and logistic regression, fitted on ``train``."""
    pipe = prep.assembled_pipeline(scale=True).fit(train)
    lr = estimator("logistic", maxIter=max_iter, regParam=reg, elasticNetParam=0.0).fit(pipe.transform(train))
    return pipe, lr


def logistic_coefficients(gold: DataFrame, max_iter: int = 100, reg: float = 0.1) -> DataFrame:
    """The grouped preset's logistic regression fitted on the patient-split training rows.

    One row per slot (numeric features, then one-hot slots) plus slot -1 for
    the intercept; coefficients are on the scale of the unit-variance inputs.
    """
    spark = gold.sparkSession
    train = splits.split_by_group(gold).where("is_train").withColumn("label", F.col(LABEL).cast("double"))
    pipe, lr = fit_logistic(train, max_iter, reg)
    names = prep.slot_names(pipe)
    rows = [(i, n, float(c)) for i, (n, c) in enumerate(zip(names, lr.coefficients.toArray()))]
    rows.append((-1, "intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "slot int, feature string, coefficient double")


def gaussian_nb_statistics(train: DataFrame, features: Sequence[str] = GOLD_NUMERIC, label: str = LABEL,
                           smoothing: float = 1e-9) -> DataFrame:
    """Prior per class, and mean and smoothed population variance per class and feature.

    The smoothing adds ``smoothing`` times the largest population variance of
    any feature over all training rows. All statistics are plain aggregates.
    """
    long = train.select(F.col(label).cast("int").alias("label"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features])).alias("_f")
    ).select("label", "_f.feature", "_f.x")
    per_class = long.groupBy("label", "feature").agg(F.count(F.lit(1)).alias("_n"), F.avg("x").alias("mean"),
                                                     F.var_pop("x").alias("_var"))
    overall = long.groupBy("feature").agg(F.var_pop("x").alias("_v"), F.count(F.lit(1)).alias("_total"))
    top = overall.agg(F.max("_v").alias("v"), F.max("_total").alias("n")).first()
    eps, total = (top["v"] or 0.0) * smoothing, top["n"] or 0
    return per_class.select("label", "feature", (F.col("_n") / F.lit(float(total))).alias("prior"), "mean",
                            (F.col("_var") + F.lit(eps)).alias("variance"))
