"""Train/test splits and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import group_bucket
from carelake.operators.ranking import row_ranks


def split_by_group(df: DataFrame, key: str = "subject_id", train_buckets: int = 8, buckets: int = 10,
                   out: str = "is_train") -> DataFrame:
    """Train when the key's hash bucket is below ``train_buckets``: no key falls on both sides."""
    return df.withColumn(out, group_bucket(key, buckets) < train_buckets)


def split_random(df: DataFrame, test: float = 0.2, seed: int = 42, out: str = "is_train") -> DataFrame:
    """Each row goes to test independently with probability ``test``.

    The draw depends on the input partitioning, so callers that read the
    split more than once should persist or checkpoint the result first.
    """
    return df.withColumn(out, F.rand(seed) >= F.lit(test))


def stratified_quotas(df: DataFrame, label: str, test: float) -> DataFrame:
    """Per class: rows and test rows, with t = ceil(test * n) test rows in all.

    Each class first gets floor(t n_c / n); the rows left over go one each to
    the classes with the largest remainders, the smaller label first on ties.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    n = F.sum("_nc").over(everything)
    t = F.ceil(F.lit(float(test)) * n)
    q = counts.select(label, "_nc", n.alias("_n"), t.alias("_t"))
    q = q.withColumn("_base", F.floor(F.col("_t") * F.col("_nc") / F.col("_n"))) \
         .withColumn("_rem", (F.col("_t") * F.col("_nc")) % F.col("_n"))
    q = q.withColumn("_left", F.col("_t") - F.sum("_base").over(everything))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label).asc())
    q = q.withColumn("_extra", (F.row_number().over(order) <= F.col("_left")).cast("int"))
    return q.select(label, (F.col("_base") + F.col("_extra")).cast("bigint").alias("_quota"))


def split_stratified(df: DataFrame, label: str = "readmission_30", id_col: str = "hadm_id",
                     test: float = 0.2, seed: int = 42, out: str = "is_train") -> DataFrame:
    """Exact stratified split, deterministic from ``seed`` whatever the partitioning.

    Within each class, the test rows are those with the smallest md5 digest of
    ``"<seed>:<id>"``. The per-class rank is computed within ranges of the
    digest's first three hex digits, so the two classes never become two
    giant window tasks. The quota table holds one row per class.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    rows = df.withColumn("_digest", digest)
    ranked = row_ranks(rows, [label], "_digest", F.coalesce(F.substring("_digest", 1, 3), F.lit("")), out="_rank")
    quotas = stratified_quotas(df, label, test)
    # One row per class: broadcasting it keeps the two label values from
    # becoming two giant join tasks.
    joined = ranked.join(F.broadcast(quotas), on=label, how="left")
    return joined.withColumn(out, F.col("_rank") >= F.col("_quota")).drop("_digest", "_rank", "_quota")


def with_class_weights(df: DataFrame, label: str = "readmission_30", out: str = "weight") -> DataFrame:
    """Row weight n / (k * n_c), so every class carries n / k in total.

    The per-class count table has one row per class present.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    everything = Window.partitionBy()
    weights = counts.select(label, (F.sum("_nc").over(everything)
                                    / (F.count(F.lit(1)).over(everything) * F.col("_nc"))).alias(out))
    return df.join(F.broadcast(weights), on=label, how="left")


def split_sizes(df: DataFrame, split_col: str = "is_train") -> DataFrame:
    """Total, train and test rows in one pass."""
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(split_col)).alias("train"),
                  F.count_if(~F.col(split_col)).alias("test"))
