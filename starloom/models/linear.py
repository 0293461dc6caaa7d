"""Generalised linear models on numeric and categorical features, as persistable Spark ML pipelines.

Models are fitted by iteratively reweighted least squares (IRLS), which takes a few passes over the
data and has a unique solution, so results are reproducible regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Number of hash buckets. Each tag is hashed twice, so two tags almost never collide in both.
TAG_HASH_FEATURES = 512

# L2 regularisation strength, expressed as a roughly equivalent number of training rows.
PRIOR_ROWS = 3.0

# Decimal places kept in predictions; much coarser than floating-point summation error.
DECIMALS = 6


def tags(**values: Column | str) -> Column:
    """Return an array of 'name=value' strings, skipping null values."""
    tag_exprs = (F.concat(F.lit(f"{name}="), value) for name, value in values.items())
    return F.array_compact(F.array(*tag_exprs))


def log_scale(amount: Column | str) -> Column:
    """Return log1p of `amount`, or null for negative amounts, which are invalid."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.when(amount >= 0, F.log1p(amount))


def build_sql_transformer(**expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds a column for each SQL expression."""
    projections = "".join(f", {sql} AS {name}" for name, sql in expressions.items())
    return SQLTransformer(statement=f"SELECT *{projections} FROM __THIS__")


def fit_linear(
    train_df: DataFrame,
    label: Column,
    numeric_cols: Sequence[str],
    tag_col: str | None,
    family: str,
    output_col: str,
) -> PipelineModel:
    """Fit a pipeline that adds `output_col`, a non-null estimate of the expected `label`.

    `family` is 'gaussian' for a continuous target and 'binomial' for a probability. `train_df` is
    scanned several times, so it should be materialized. Unlabelled rows are ignored. If there are
    no usable features or the label doesn't vary, the pipeline predicts a constant.
    """
    labelled_df = train_df.withColumn("_label", label.cast("double")).filter(
        F.isnotnull("_label")
    )
    column_stats = labelled_df.select(
        *map(_summary_stats, ["_label", *numeric_cols])
    ).first()
    row_count = column_stats["_label"].size
    stages, input_cols = _build_numeric_stages(
        {name: column_stats[name] for name in numeric_cols}, output_col
    )
    if tag_col:
        doubled_tags_sql = (
            f"concat({tag_col}, transform({tag_col}, tag -> concat(tag, '#')))"
        )
        input_cols.append(f"_{output_col}_tags")
        hashing_tf = HashingTF(
            numFeatures=TAG_HASH_FEATURES, inputCol=f"_{output_col}_twice"
        )
        stages += [
            build_sql_transformer(**{hashing_tf.getInputCol(): doubled_tags_sql}),
            hashing_tf.setOutputCol(input_cols[-1]),
        ]
    if not input_cols or column_stats["_label"].low == column_stats["_label"].high:
        return PipelineModel(
            [
                build_sql_transformer(
                    **{
                        output_col: _constant_prediction_sql(
                            column_stats["_label"], family
                        )
                    }
                )
            ]
        )

    features_col = f"_{output_col}_features"
    stages.append(VectorAssembler(inputCols=input_cols, outputCol=features_col))
    regression = GeneralizedLinearRegression(
        family=family,
        featuresCol=features_col,
        labelCol="_label",
        predictionCol=output_col,
        regParam=PRIOR_ROWS / row_count,
    )
    assembled_df = (
        PipelineModel(stages)
        .transform(labelled_df)
        .select("_label", features_col)
        .persist()
    )
    try:
        return PipelineModel([*stages, regression.fit(assembled_df)])
    finally:
        assembled_df.unpersist()


def _summary_stats(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.struct(
        F.count(value).alias("size"),
        F.min(value).alias("low"),
        F.avg(value).alias("mean"),
        F.max(value).alias("high"),
    ).alias(name)


def _build_numeric_stages(
    column_stats: dict[str, Row], output_col: str
) -> tuple[list[Transformer], list[str]]:
    """Mean-impute non-constant features, clip them to the training range and centre them."""
    centred_exprs = {
        f"_{output_col}_{name}": (
            f"least(greatest(coalesce({name}, {stats.mean}D), {stats.low}D), {stats.high}D)"
            f" - ({stats.mean}D)"
        )
        for name, stats in column_stats.items()
        if stats.low != stats.high
    }
    return [build_sql_transformer(**centred_exprs)], list(centred_exprs)


def _constant_prediction_sql(label_stats: Row, family: str) -> str:
    mean = label_stats.mean or 0.0
    if family == "binomial":
        return f"{(mean * label_stats.size + 1) / (label_stats.size + 2)}D"
    return f"{mean}D"
