"""Feature preparation: column roles, category indexes, one-hot blocks and scaling.

Statistics are always fitted on training rows and applied unchanged to every
row. Fitted pieces are MLlib pipeline stages, so a saved model carries them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.specs import GOLD_CATEGORICAL, GOLD_IDS, GOLD_NUMERIC, LABEL_CANDIDATES

_NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


#: Stands for null among category texts; sorts after every real value.
NULL_CATEGORY = "\uffff"


class EmptyInputError(ValueError):
    """Training input has no rows."""


@dataclass(frozen=True)
class Roles:
    label: str
    ids: tuple[str, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    def rows(self, columns: Sequence[str]) -> list[tuple[str, str]]:
        role = {self.label: "label", **{c: "id" for c in self.ids},
                **{c: "numeric" for c in self.numeric}, **{c: "categorical" for c in self.categorical}}
        return [(c, role[c]) for c in columns if c in role]


def column_roles(schema: T.StructType, label_candidates: Sequence[str] = LABEL_CANDIDATES,
                 ids: Sequence[str] = GOLD_IDS) -> Roles:
    """Label (first candidate present, any case), identifiers, numeric and text features."""
    names = {f.name.lower(): f.name for f in schema.fields}
    label = next((names[c.lower()] for c in label_candidates if c.lower() in names), None)
    if label is None:
        raise ValueError(f"none of the label candidates {list(label_candidates)} is a column")
    id_set = {i.lower() for i in ids}
    id_cols = tuple(f.name for f in schema.fields if f.name.lower() in id_set)
    rest = [f for f in schema.fields if f.name != label and f.name.lower() not in id_set]
    numeric = tuple(f.name for f in rest if isinstance(f.dataType, _NUMERIC_TYPES))
    categorical = tuple(f.name for f in rest if isinstance(f.dataType, T.StringType))
    return Roles(label, id_cols, numeric, categorical)


def training_frame(df: DataFrame, label_candidates: Sequence[str] = LABEL_CANDIDATES,
                   ids: Sequence[str] = GOLD_IDS) -> tuple[DataFrame, Roles]:
    """The label cast to double plus the column roles. Empty input is an error."""
    roles = column_roles(df.schema, label_candidates, ids)
    if df.isEmpty():
        raise EmptyInputError("training input is empty")
    return df.withColumn(roles.label, F.col(roles.label).cast("double")), roles


def roles_table(df: DataFrame, roles: Roles) -> DataFrame:
    """One row per column: its name and role."""
    return df.sparkSession.createDataFrame(roles.rows(df.columns), "column_name string, role string")


def _long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("_kv")).select(*keep, "_kv.column_name", "_kv.value")


def category_index(train: DataFrame, cols: Sequence[str] = GOLD_CATEGORICAL) -> DataFrame:
    """Per column, each non-null training value's index by falling count, ties by text.

    Null and values unseen in training share index k, the number of distinct
    non-null training values; that row carries the training rows with null.
    The window runs over one column's vocabulary, never over rows.
    """
    counts = _long(train, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("train_count"))
    seen = counts.where(F.col("value").isNotNull())
    order = Window.partitionBy("column_name").orderBy(F.col("train_count").desc(), F.col("value").asc())
    indexed = seen.select("column_name", "value", (F.row_number().over(order) - 1).cast("int").alias("index"),
                          "train_count")
    per_col = counts.groupBy("column_name").agg(
        F.count_if(F.col("value").isNotNull()).cast("int").alias("index"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("train_count"))), F.lit(0)).cast("bigint")
        .alias("train_count"))
    nulls = per_col.select("column_name", F.lit(None).cast("string").alias("value"), "index", "train_count")
    return indexed.unionByName(nulls)


def one_hot_slots(df: DataFrame, index: DataFrame, key: str = "hadm_id",
                  cols: Sequence[str] = GOLD_CATEGORICAL) -> DataFrame:
    """Per row and column: block size k and the hot slot (null for null or unseen values).

    A few values (one gender, one admission type) cover most rows. Adaptive
    execution broadcasts the fitted index while it is small and splits skewed
    partitions when it is not.
    """
    from carelake.operators.ranking import materialize

    index = materialize(index)
    long = _long(df, cols, keep=[key])
    seen = index.where(F.col("value").isNotNull()).select("column_name", "value", F.col("index").alias("hot_slot"))
    sizes = index.where(F.col("value").isNull()).select("column_name", F.col("index").alias("size"))
    slots = long.join(seen, on=["column_name", "value"], how="left").join(sizes, on="column_name", how="left")
    return slots.select(key, "column_name", "size", "hot_slot")


def indexed_one_hot_stages(cols: Sequence[str] = GOLD_CATEGORICAL) -> list:
    """MLlib stages: index by falling frequency (null/unseen at k), one-hot with the unknown slot dropped."""
    idx = [f"{c}__idx" for c in cols]
    vec = [f"{c}__vec" for c in cols]
    return [
        StringIndexer(inputCols=list(cols), outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, dropLast=True),
    ]


def assembled_pipeline(numeric: Sequence[str] = GOLD_NUMERIC, categorical: Sequence[str] = GOLD_CATEGORICAL,
                       out: str = "features", on_invalid: str = "error", scale: bool = False) -> Pipeline:
    """Numeric columns then one-hot blocks in one vector; optionally divided by train sample deviations."""
    stages = indexed_one_hot_stages(categorical)
    assembled = out if not scale else f"{out}__raw"
    stages.append(VectorAssembler(inputCols=list(numeric) + [f"{c}__vec" for c in categorical],
                                  outputCol=assembled, handleInvalid=on_invalid))
    if scale:
        stages.append(StandardScaler(inputCol=assembled, outputCol=out, withMean=False, withStd=True))
    return Pipeline(stages=stages)


def slot_names(model: PipelineModel, numeric: Sequence[str] = GOLD_NUMERIC,
               categorical: Sequence[str] = GOLD_CATEGORICAL) -> list[str]:
    """Human-readable name of every slot of the assembled vector."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = list(numeric)
    for col, labels in zip(categorical, indexer.labelsArray):
        names += [f"{col}={v}" for v in labels]
    return names


def _sql_string(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v) -> str:
    return "CAST(NULL AS DOUBLE)" if v is None else f"CAST('{float(v)!r}' AS DOUBLE)"


def fit_standardizer(train: DataFrame, cols: Sequence[str], suffix: str = "__std") -> SQLTransformer:
    """Centre by the training mean and divide by the training population deviation.

    A constant column (deviation 0) maps to 0.0. Only the 2 x len(cols)
    statistics reach the driver; they are frozen into a SQL stage.
    """
    stats = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    parts = []
    for i, c in enumerate(cols):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        expr = f"CASE WHEN {_sql_double(s)} = 0 THEN 0.0 ELSE (CAST(`{c}` AS DOUBLE) - {_sql_double(m)}) / {_sql_double(s)} END"
        parts.append(f"{expr} AS `{c}{suffix}`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(parts)} FROM __THIS__")


def category_block_stages(cols: Sequence[str], prefix: str = "__oh") -> tuple[list, list[str]]:
    """One-hot blocks with one slot per distinct training value, null its own category.

    Slots are ordered by ascending text with the null category last (only when
    null occurs in training); values unseen in training give an all-zero block.
    Returns the stages and the names of the block columns.
    """
    texts, indexes, blocks = ([f"{prefix}_{kind}_{i}" for i in range(len(cols))] for kind in ("text", "index", "block"))
    filled = ", ".join(f"coalesce(`{c}`, {_sql_string(NULL_CATEGORY)}) AS `{t}`" for c, t in zip(cols, texts))
    return [SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
            StringIndexer(inputCols=texts, outputCols=indexes, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=indexes, outputCols=blocks, dropLast=True)], blocks


def fit_balanced_preparation(train: DataFrame, roles: Roles, out: str = "features") -> PipelineModel:
    """Standardized numeric features then null-aware one-hot blocks, fitted on ``train``."""
    stages, blocks = category_block_stages(roles.categorical) if roles.categorical else ([], [])
    assembler = VectorAssembler(inputCols=[f"{c}__std" for c in roles.numeric] + blocks, outputCol=out,
                                handleInvalid="error")
    return Pipeline(stages=[fit_standardizer(train, roles.numeric), *stages, assembler]).fit(train)
