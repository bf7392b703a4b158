"""Evaluation queries over the log of deployed models' scores and observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import evaluation as ev
from carelake.operators.calibration import calibrate
from carelake.operators.resampling import redrawn_auc
from carelake.sources import tables
from carelake.specs import GROUPED_GRID

BY_MODEL = ("model_name",)


def _scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.read_table(spark, source_dir, "model_scores").select(
        "model_name", "model_version", "score", "label")


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.threshold_sweep(_scores(spark, source_dir), GROUPED_GRID, BY_MODEL)


def best_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.best_threshold(ev.threshold_sweep(_scores(spark, source_dir), GROUPED_GRID, BY_MODEL), BY_MODEL)


def confusion_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.confusion_at(_scores(spark, source_dir), 0.5, BY_MODEL)


def roc_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.curve_areas(_scores(spark, source_dir), BY_MODEL).select(
        "model_name", "positives", "negatives", "roc_auc")


def pr_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.curve_areas(_scores(spark, source_dir), BY_MODEL).select("model_name", "pr_auc")


def average_precision(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.curve_areas(_scores(spark, source_dir), BY_MODEL).select("model_name", "average_precision")


def prediction_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.prediction_accuracy(_scores(spark, source_dir), BY_MODEL)


def champion_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.champion(best_threshold(spark, source_dir))


def evaluation_by_model_version(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.evaluation_report(_scores(spark, source_dir), ("model_name", "model_version"))


def roc_auc_binned(spark: SparkSession, source_dir: str) -> DataFrame:
    return ev.roc_auc_binned(_scores(spark, source_dir), 1000, BY_MODEL)


def score_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calibrated readmission probability of every score a model has logged."""
    found = calibrate(_scores(spark, source_dir), "model_name")
    return found.withColumnsRenamed({"rows": "scored_rows", "positives": "readmitted"})


def auc_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's ROC-AUC with its 95 % confidence interval."""
    scores = tables.read_table(spark, source_dir, "model_scores").select("model_name", "hadm_id", "score", "label")
    areas = ev.curve_areas(scores, BY_MODEL).select("model_name", "roc_auc")
    defined = F.col("roc_auc").isNotNull()
    return redrawn_auc(scores, "model_name").join(areas, "model_name").select(
        "model_name", F.col("stays").alias("admissions"), "roc_auc",
        F.when(defined, F.col("lower")).alias("lower"), F.when(defined, F.col("upper")).alias("upper"))


# Plain-SQL statements of the same metrics over model_scores (DuckDB dialect).
_SWEEP_CTES = """
WITH s AS (SELECT model_name, model_version, score, label FROM model_scores WHERE score IS NOT NULL),
grid AS (SELECT DISTINCT model_name, CAST(i AS DOUBLE) / 100 AS threshold FROM s, range(5, 96) r(i)),
counts AS (
  SELECT g.model_name, g.threshold,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn
  FROM grid g JOIN s ON g.model_name = s.model_name GROUP BY g.model_name, g.threshold
), sweep AS (
  SELECT model_name, threshold, tp, fp, fn,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
  FROM counts
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) AS rn,
           max(f1) OVER (PARTITION BY model_name) AS top FROM sweep)
  WHERE (top > 0 AND rn = 1) OR (top = 0 AND threshold = 0.5)
)
"""

THRESHOLD_SWEEP_SQL = _SWEEP_CTES + "SELECT * FROM sweep"

BEST_THRESHOLD_SQL = _SWEEP_CTES + "SELECT model_name, threshold, tp, fp, fn, f1 FROM best"

CHAMPION_MODEL_SQL = _SWEEP_CTES + """
SELECT model_name, threshold, f1 FROM best WHERE f1 > 0
ORDER BY f1 DESC, coalesce(nullif(list_position(['logistic_regression', 'random_forest', 'gradient_boosting',
         'decision_tree', 'gaussian_nb'], model_name), 0), 99), model_name LIMIT 1
"""

CONFUSION_METRICS_SQL = """
WITH c AS (
  SELECT model_name,
         count(*) FILTER (WHERE score >= 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score >= 0.5 AND label <> 1) AS fp,
         count(*) FILTER (WHERE score < 0.5 AND label <> 1) AS tn, count(*) FILTER (WHERE score < 0.5 AND label = 1) AS fn
  FROM model_scores WHERE score IS NOT NULL GROUP BY model_name)
SELECT model_name, tp, fp, tn, fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

# Exact ROC-AUC by comparing every positive with every negative (small tables only).
ROC_AUC_SQL = """
WITH s AS (SELECT model_name, score, label FROM model_scores WHERE score IS NOT NULL),
n AS (SELECT model_name, count(*) FILTER (WHERE label = 1) AS positives,
             count(*) FILTER (WHERE label <> 1) AS negatives FROM s GROUP BY model_name),
pairs AS (
  SELECT p.model_name, sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s q ON p.model_name = q.model_name AND p.label = 1 AND q.label <> 1 GROUP BY p.model_name)
SELECT n.model_name, n.positives, n.negatives,
       CASE WHEN n.positives > 0 AND n.negatives > 0 THEN pairs.wins / (n.positives * n.negatives) END AS roc_auc
FROM n LEFT JOIN pairs ON n.model_name = pairs.model_name
"""

_CURVE_CTES = """
WITH pts AS (
  SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM model_scores WHERE score IS NOT NULL GROUP BY model_name, score
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model_name) AS p_total
  FROM pts WINDOW w AS (PARTITION BY model_name ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), curve AS (
  SELECT *, tp / (tp + fp) AS prec, tp / p_total AS rec,
         lag(tp / (tp + fp)) OVER (PARTITION BY model_name ORDER BY score DESC) AS prev_prec,
         coalesce(lag(tp / p_total) OVER (PARTITION BY model_name ORDER BY score DESC), 0) AS prev_rec
  FROM cum
)
"""

PR_AUC_SQL = _CURVE_CTES + """
SELECT model_name,
       CASE WHEN max(p_total) > 0 THEN sum((rec - prev_rec) * (prec + coalesce(prev_prec, prec)) / 2) END AS pr_auc
FROM curve GROUP BY model_name
"""

AVERAGE_PRECISION_SQL = _CURVE_CTES + """
SELECT model_name, CASE WHEN max(p_total) > 0 THEN sum((rec - prev_rec) * prec) END AS average_precision
FROM curve GROUP BY model_name
"""

PREDICTION_ACCURACY_SQL = """
SELECT model_name, count(*) AS rows,
       avg(CASE WHEN (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM model_scores WHERE score IS NOT NULL GROUP BY model_name
"""

EVALUATION_BY_MODEL_VERSION_SQL = """
WITH s AS (SELECT model_name, model_version, score, label FROM model_scores WHERE score IS NOT NULL),
grid AS (SELECT DISTINCT model_name, model_version, CAST(i AS DOUBLE) / 100 AS threshold FROM s, range(5, 96) r(i)),
counts AS (
  SELECT g.model_name, g.model_version, g.threshold,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label = 1) AS tp,
         count(*) FILTER (WHERE s.score >= g.threshold AND s.label <> 1) AS fp,
         count(*) FILTER (WHERE s.score < g.threshold AND s.label = 1) AS fn,
         count(*) FILTER (WHERE s.score < g.threshold AND s.label <> 1) AS tn
  FROM grid g JOIN s ON g.model_name = s.model_name AND g.model_version = s.model_version
  GROUP BY g.model_name, g.model_version, g.threshold
), sweep AS (
  SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1 FROM counts
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name, model_version ORDER BY f1 DESC, threshold) AS rn,
           max(f1) OVER (PARTITION BY model_name, model_version) AS top FROM sweep)
  WHERE (top > 0 AND rn = 1) OR (top = 0 AND threshold = 0.5)
), pts AS (
  SELECT model_name, model_version, score, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg
  FROM s GROUP BY model_name, model_version, score
), cum AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM pts WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
), areas AS (
  SELECT model_name, model_version, sum(pos) AS p, sum(neg) AS n,
         sum(neg * (2 * tp - pos)) AS roc_sum,
         sum(pos * tp / (tp + fp)) AS ap_sum,
         sum(pos * (tp / (tp + fp) + CASE WHEN (tp - pos) + (fp - neg) > 0
                                          THEN (tp - pos) / ((tp - pos) + (fp - neg)) ELSE tp / (tp + fp) END) / 2) AS pr_sum
  FROM cum GROUP BY model_name, model_version
)
SELECT b.model_name, b.model_version, CAST(a.p + a.n AS BIGINT) AS rows, b.threshold,
       (b.tp + b.tn) / (b.tp + b.fp + b.tn + b.fn) AS accuracy,
       CASE WHEN b.tp + b.fp = 0 THEN 0.0 ELSE b.tp / (b.tp + b.fp) END AS precision,
       CASE WHEN b.tp + b.fn = 0 THEN 0.0 ELSE b.tp / (b.tp + b.fn) END AS recall,
       b.f1,
       CASE WHEN a.p > 0 AND a.n > 0 THEN a.roc_sum / (2.0 * a.p * a.n) END AS roc_auc,
       CASE WHEN a.p > 0 THEN a.pr_sum / a.p END AS pr_auc,
       CASE WHEN a.p > 0 THEN a.ap_sum / a.p END AS average_precision
FROM best b JOIN areas a ON b.model_name = a.model_name AND b.model_version = a.model_version
"""
