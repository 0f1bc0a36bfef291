"""Predict engagement from duration and other metadata to identify over- and underperforming media."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    sha2,
    sqrt,
    substring,
    var_pop,
    when,
)

from playlake.functions.measures import safe_divide
from playlake.operators.dedupe import get_latest_snapshots
from playlake.session import materialize, run_concurrently
from playlake.sources.lake import Lake

# SQL feature expressions over the metadata columns. They are saved with the model to prevent training/serving skew.
FEATURES = {
    "log_duration": "ln(duration)",
    "is_audio": "int(lower(type) <=> 'audio')",
    "is_video": "int(lower(type) <=> 'video')",
    "log_title_length": "ln(1 + coalesce(length(name), 0))",
}

# Deterministic 25% holdout split: a media is held out if the hex SHA-256 of its ID starts with one of these digits.
HOLDOUT_DIGITS = ("0", "1", "2", "3")

# Fallback prediction when the training set is empty.
DEFAULT_ENGAGEMENT = 0.5


def build_labelled_media(stats: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return media that have plays and a valid latest `engagement`, with their metadata and a `held_out` flag."""
    labels = get_latest_snapshots(stats).filter(
        (col("play_count") > 0) & col("engagement").between(0, 1)
    )
    attributes = (
        get_latest_snapshots(metadata)
        .filter(col("duration") > 0)
        .select("media_id", "duration", "name", "type")
    )
    is_holdout = substring(sha2("media_id", 256), 1, 1).isin(*HOLDOUT_DIGITS)
    return attributes.join(
        labels.select("media_id", "engagement"), "media_id"
    ).withColumn("held_out", is_holdout)


def fit_engagement_model(training_data: DataFrame) -> PipelineModel:
    """Fit a ridge regression on the features. The normal equations are computed in one pass over `training_data`."""
    if training_data.isEmpty():
        return PipelineModel(
            [_build_sql_transformer({"prediction": f"double({DEFAULT_ENGAGEMENT})"})]
        )
    regression = LinearRegression(
        labelCol="engagement", regParam=0.002, solver="normal"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(
        stages=[_build_sql_transformer(FEATURES), assembler, regression]
    ).fit(training_data)


def score_media(model: PipelineModel, media: DataFrame) -> DataFrame:
    """Add `expected_engagement`, clipped to [0, 1], to metadata rows. Durations must be positive."""
    clipped_prediction = least(greatest("prediction", lit(0.0)), lit(1.0))
    return model.transform(media).select(
        *media.columns, clipped_prediction.alias("expected_engagement")
    )


def compute_holdout_rmse(scored: DataFrame) -> DataFrame:
    """Return one row with the holdout RMSE of the model and of a baseline that predicts the training mean."""
    is_holdout = col("held_out")
    label = col("engagement")
    holdout_label = when(is_holdout, label)
    model_rmse = sqrt(avg((holdout_label - col("expected_engagement")) ** 2))
    baseline_rmse = sqrt(
        var_pop(holdout_label)
        + (avg(holdout_label) - avg(when(~is_holdout, label))) ** 2
    )
    return scored.agg(
        count(holdout_label).alias("test_rows"),
        model_rmse.alias("model_error"),
        baseline_rmse.alias("baseline_error"),
        (1 - safe_divide(model_rmse, baseline_rmse)).alias("improvement"),
    )


def train_engagement_model(
    lake: Lake, stats: DataFrame, metadata: DataFrame, version: str
) -> DataFrame:
    """Fit a model on the training split, save it as a new `version`, and return all labelled media with predictions.

    Holdout metrics are written to `audit/engagement_model_errors`.
    """
    media = materialize(build_labelled_media(stats, metadata))
    model = fit_engagement_model(media.filter(~col("held_out")))
    scored = score_media(model, media)
    metrics = compute_holdout_rmse(scored).withColumn("version", lit(version))
    run_concurrently(
        lake.spark,
        lambda: model.save(_model_path(lake, version)),
        lambda: lake.table("audit", "engagement_model_errors", []).insert_missing(
            metrics, ["version"]
        ),
    )
    return scored


def load_engagement_model(lake: Lake, version: str) -> PipelineModel:
    """Load a saved model for use with `score_media`."""
    return PipelineModel.load(_model_path(lake, version))


def _model_path(lake: Lake, version: str) -> str:
    return f"{lake.root}/models/expected_engagement/{version}"


def _build_sql_transformer(expressions: dict[str, str]) -> SQLTransformer:
    columns = ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
