"""Evaluation of binary scores: threshold sweeps, confusion metrics and curve areas.

Every function takes a table of scores and labels plus optional grouping
columns (model, version, ...), so one call evaluates many models. Only
aggregates cross a shuffle: scores are first reduced to per-bucket or
per-distinct-score counts, and running sums use ``ranking.running_totals``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import ratio_or_zero
from carelake.operators.ranking import materialize, running_totals
from carelake.specs import GROUPED_GRID, MODEL_ORDER

# Score ranges used to split running sums over distinct scores.
_SCORE_RANGES = 1 << 16


def _scored(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(F.col(score).isNotNull())


def _pos(label: str) -> Column:
    return F.col(label) == 1


def _grid_value(i: Column) -> Column:
    return i.cast("double") / F.lit(100.0)


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def grid_index(score: str | Column, first: int, last: int) -> Column:
    """Index i of the highest grid value i/100 at or below the score.

    Compared as doubles, like the thresholds themselves, so a score exactly on
    a grid value is never off by one. Scores under the grid map to first - 1.
    """
    s = F.col(score) if isinstance(score, str) else score
    i0 = F.floor(s * 100).cast("int")
    i = F.when(_grid_value(i0 + 1) <= s, i0 + 1).when(_grid_value(i0) > s, i0 - 1).otherwise(i0)
    return F.when(i < first, F.lit(first - 1)).when(i > last, F.lit(last)).otherwise(i)


def threshold_sweep(scored: DataFrame, grid: tuple[int, int] = GROUPED_GRID, by: Sequence[str] = (),
                    score: str = "score", label: str = "label") -> DataFrame:
    """tp, fp, fn, precision, recall and F1 at every threshold i/100 of the grid.

    A row is positive when score >= threshold. Each ratio is 0 when its
    divisor is 0. Every grid value appears for every group. Rows are reduced
    to counts per (group, grid bucket) in one pass; the cumulative counts
    then come from a second aggregation over that small table, with no join
    and no window.
    """
    by = list(by)
    first, last = grid
    rows = _scored(scored, score, label)
    counts = rows.groupBy(*by, grid_index(score, first, last).alias("_b")).agg(
        F.count_if(_pos(label)).alias("_p"), F.count_if(~_pos(label)).alias("_n"))
    # Each bucket adds its counts to every threshold at or below it; the
    # exploded rows are at most (grid size) per bucket of the small count table.
    spread = counts.select(*by, "_b", "_p", "_n", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_i"))
    reached = F.col("_b") >= F.col("_i")
    swept = spread.groupBy(*by, "_i").agg(
        F.sum(F.when(reached, F.col("_p")).otherwise(0)).alias("tp"),
        F.sum(F.when(reached, F.col("_n")).otherwise(0)).alias("fp"),
        F.sum("_p").alias("_pos_total"))
    swept = swept.withColumn("fn", F.col("_pos_total") - F.col("tp"))
    return swept.select(
        *by,
        (F.col("_i").cast("double") / F.lit(100.0)).alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        F.col("fn").cast("bigint").alias("fn"),
        ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("recall"),
        ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1"),
    )


def best_threshold(sweep: DataFrame, by: Sequence[str] = (), default: float = 0.5) -> DataFrame:
    """Per group, the threshold with the highest F1, the lowest on ties.

    When every F1 is 0 the result is the ``default`` threshold's row.
    """
    by = list(by)
    fallback = F.when((F.col("f1") == 0) & (F.col("threshold") == default), 1).otherwise(0)
    key = F.struct(F.col("f1"), fallback, -F.col("threshold"))
    row = F.struct("threshold", "tp", "fp", "fn", "f1")
    agg = sweep.groupBy(*by).agg(F.max_by(row, key).alias("_b")) if by else sweep.agg(F.max_by(row, key).alias("_b"))
    return agg.select(*by, "_b.*")


def confusion_at(scored: DataFrame, threshold: float | Column = 0.5, by: Sequence[str] = (),
                 score: str = "score", label: str = "label") -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and F1 at one threshold."""
    by = list(by)
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col(score) >= t
    rows = _scored(scored, score, label)
    aggs = [F.count_if(pred & _pos(label)).alias("tp"), F.count_if(pred & ~_pos(label)).alias("fp"),
            F.count_if(~pred & ~_pos(label)).alias("tn"), F.count_if(~pred & _pos(label)).alias("fn")]
    counts = rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)
    return with_rates(counts, by)


def with_rates(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    return counts.select(
        *by, "tp", "fp", "tn", "fn",
        ratio_or_zero(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
        ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def curve_points(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
                 label: str = "label") -> DataFrame:
    """One row per group and distinct score, in falling score order.

    pos and neg count the rows at the score; tp and fp count the rows at or
    above it (cumulative).
    """
    by = list(by)
    points = materialize(_scored(scored, score, label).groupBy(*by, score).agg(
        F.count_if(_pos(label)).alias("pos"), F.count_if(~_pos(label)).alias("neg")))
    # Never null, so both branches of the running sums plan the same shuffle and share it.
    ranges = F.coalesce(F.floor(F.col(score) * F.lit(_SCORE_RANGES)), F.lit(0))
    cum = running_totals(points, by, score, ["pos", "neg"], ranges, descending=True)
    return cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def curve_areas(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
                label: str = "label") -> DataFrame:
    """Exact ROC-AUC (ties count half), trapezoid PR-AUC and step average precision.

    All three are sums over the distinct-score points, so each group needs a
    single aggregation after the running sums:
    ROC-AUC = sum(neg * (2 tp - pos)) / (2 P N);
    AP = sum(pos * precision) / P;
    PR-AUC = sum(pos * (precision + previous precision) / 2) / P, where the
    curve starts at recall 0 with the first point's precision.
    ROC-AUC is null without both classes; the PR areas are null without
    positives.
    """
    by = list(by)
    pts = curve_points(scored, by, score, label)
    prec = _d("tp") / (_d("tp") + _d("fp"))
    prev_tp, prev_fp = _d("tp") - _d("pos"), _d("fp") - _d("neg")
    prev_prec = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(prec)
    aggs = [
        F.sum("pos").cast("bigint").alias("positives"), F.sum("neg").cast("bigint").alias("negatives"),
        F.sum(_d("neg") * (2 * _d("tp") - _d("pos"))).alias("_roc"),
        F.sum(_d("pos") * prec).alias("_ap"),
        F.sum(_d("pos") * (prec + prev_prec) / 2).alias("_pr"),
    ]
    sums = pts.groupBy(*by).agg(*aggs) if by else pts.agg(*aggs)
    P, N = _d("positives"), _d("negatives")
    return sums.select(
        *by, "positives", "negatives",
        F.when((P > 0) & (N > 0), F.col("_roc") / (2 * P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_pr") / P).alias("pr_auc"),
        F.when(P > 0, F.col("_ap") / P).alias("average_precision"),
    )


def roc_auc_binned(scored: DataFrame, bins: int = 1000, by: Sequence[str] = (), score: str = "score",
                   label: str = "label") -> DataFrame:
    """Trapezoid ROC-AUC through the edges of at most ``bins`` equal-width score bins.

    Each bin is a run of neighbouring scores on [0, 1] (scores outside fall in
    the end bins), so the error is at most the largest share of positives or
    negatives in one bin. Only per-bin counts are shuffled.
    """
    by = list(by)
    b = F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = _scored(scored, score, label).groupBy(*by, b.alias("_bin")).agg(
        F.count_if(_pos(label)).alias("pos"), F.count_if(~_pos(label)).alias("neg"))
    w = Window.partitionBy(*by).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select(*by, "pos", "neg", F.sum("pos").over(w).alias("tp"))
    aggs = [F.sum("pos").alias("_pos_total"), F.sum("neg").alias("_N"),
            F.sum(_d("neg") * (2 * _d("tp") - _d("pos"))).alias("_roc")]
    sums = cum.groupBy(*by).agg(*aggs) if by else cum.agg(*aggs)
    P, N = _d("_pos_total"), _d("_N")
    return sums.select(*by, F.when((P > 0) & (N > 0), F.col("_roc") / (2 * P * N)).alias("roc_auc_approx"))


def prediction_accuracy(scored: DataFrame, by: Sequence[str] = (), score: str = "score",
                        label: str = "label", threshold: float = 0.5) -> DataFrame:
    """Rows and the share whose untuned prediction (score >= threshold) equals the label."""
    by = list(by)
    pred = (F.col(score) >= threshold).cast("int")
    aggs = [F.count(F.lit(1)).alias("rows"), F.avg((pred == F.col(label)).cast("double")).alias("accuracy")]
    rows = _scored(scored, score, label)
    return rows.groupBy(*by).agg(*aggs) if by else rows.agg(*aggs)


def champion(best: DataFrame, metric: str = "f1", model: str = "model_name",
             order: Sequence[str] = MODEL_ORDER, columns: Sequence[str] = ("model_name", "threshold", "f1")) -> DataFrame:
    """The single best model by ``metric`` among those scoring above 0.

    Ties go to the model earliest in ``order`` (unlisted models after, by
    name). No row when no model scores above 0.
    """
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col(model))
    rank = F.when(rank == 0, F.lit(len(order) + 1)).otherwise(rank)
    return (best.where(F.col(metric) > 0)
            .orderBy(F.col(metric).desc(), rank.asc(), F.col(model).asc())
            .limit(1).select(*columns))


def evaluation_report(scored: DataFrame, by: Sequence[str], grid: tuple[int, int] = GROUPED_GRID,
                      score: str = "score", label: str = "label") -> DataFrame:
    """Per group: best threshold, metrics there, ROC-AUC, PR-AUC and average precision.

    Metrics at the chosen threshold come from the sweep's own counts, so the
    scores are read once for the sweep and once for the curves.
    """
    by = list(by)
    best = best_threshold(threshold_sweep(scored, grid, by, score, label), by)
    areas = curve_areas(scored, by, score, label)
    joined = best.join(areas, on=by, how="inner")
    tn = F.col("negatives") - F.col("fp")
    rows = F.col("positives") + F.col("negatives")
    return joined.select(
        *by, rows.alias("rows"), "threshold",
        ratio_or_zero(F.col("tp") + tn, rows).alias("accuracy"),
        ratio_or_zero("tp", F.col("tp") + F.col("fp")).alias("precision"),
        ratio_or_zero("tp", F.col("tp") + F.col("fn")).alias("recall"),
        "f1", "roc_auc", "pr_auc", "average_precision",
    )
