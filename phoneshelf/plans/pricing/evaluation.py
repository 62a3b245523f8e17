"""Train price models on two thirds of the model table and evaluate them on the rest."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.concurrency import side_by_side
from phoneshelf.functions.basics import map_lookup
from phoneshelf.operators.ordering import top_n
from phoneshelf.operators.regression import regression_metrics
from phoneshelf.operators.shaping import create_names_df
from phoneshelf.plans.pricing.features import (
    TARGET,
    split_model_table,
    write_model_table,
)
from phoneshelf.plans.pricing.models import LEARNERS, PriceModel, TrainingSet
from phoneshelf.sources.tables import save_table
from phoneshelf.sources.workspace import checkpoint, join_path, resolve_output_dir

log = logging.getLogger(__name__)

CURVE_ROUNDS = 100


class Experiment:
    """A train/test split of the model table that can be reused across models."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.table = checkpoint(split_model_table(spark, data_dir))
        self.training = TrainingSet(self.table.filter(~F.col("is_test")))

    def assess(
        self, kind: str, model: PriceModel, out_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Evaluate a model and return predictions for all rows and a single row of test metrics.

        Writes ``predictions``, ``errors`` and ``model`` under ``<out_dir>/<kind>``.
        """
        scored = model.predict(self.table).select(
            "row_id", TARGET, "is_test", "predicted_price"
        )
        predictions, _ = side_by_side(
            scored.sparkSession,
            partial(save_table, scored, join_path(out_dir, kind, "predictions")),
            partial(model.save, join_path(out_dir, kind, "model")),
        )

        is_test = F.col("is_test")
        metrics = predictions.agg(
            F.lit(kind).alias("model"),
            F.count("*").alias("total_rows"),
            F.count_if(~is_test).alias("train_rows"),
            F.count_if(is_test).alias("test_rows"),
            F.lit(model.train_seconds).alias("train_seconds"),
            *regression_metrics(
                F.when(is_test, F.col(TARGET)), F.col("predicted_price")
            ),
        )
        log.info(
            "Trained the %s model in %.1f s; see %s", kind, model.train_seconds, out_dir
        )
        return predictions, save_table(metrics, join_path(out_dir, kind, "errors"))


def _get_predictions(
    kind: str, spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    out_dir = resolve_output_dir(spark, out_dir, "price-model")
    experiment = Experiment(spark, data_dir)
    predictions, _ = experiment.assess(kind, experiment.training.fit(kind), out_dir)
    return predictions


def price_model_boosted(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees, record their test metrics and score every row."""
    return _get_predictions("boosted", spark, data_dir, out_dir)


def price_model_tree(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a decision tree, record its test metrics and score every row."""
    return _get_predictions("tree", spark, data_dir, out_dir)


def price_model_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, record its test metrics and score every row."""
    return _get_predictions("forest", spark, data_dir, out_dir)


def compare_price_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train all three model types on the same split and compare their test metrics.

    Writes ``model_table``, a directory for each model, and the returned ``comparison`` table.
    """
    out_dir = resolve_output_dir(spark, out_dir, "price-models")
    experiment = Experiment(spark, data_dir)
    # Train sequentially because training time is part of the comparison.
    models = {kind: experiment.training.fit(kind) for kind in LEARNERS}
    *results, _ = side_by_side(
        spark,
        *(
            partial(experiment.assess, kind, model, out_dir)
            for kind, model in models.items()
        ),
        partial(write_model_table, experiment.table.drop("is_test"), out_dir),
    )
    comparison = reduce(DataFrame.union, (metrics for _, metrics in results))
    return save_table(comparison, join_path(out_dir, "comparison"))


def price_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the random forest price model."""
    importances = Experiment(spark, data_dir).training.fit("forest").importances()
    features = create_names_df(spark, "feature", importances)
    scored = features.withColumn("importance", map_lookup("feature", importances))
    ranked = top_n(
        scored, [F.desc("importance"), "feature"], len(importances), "importance_rank"
    )
    return ranked.select(*scored.columns, "importance_rank")


def boosting_error_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return train and test MSE per boosting iteration, flagging the lowest test MSE.

    Uses the same model as ``price_model_boosted``, trained for 100 iterations.
    """
    experiment = Experiment(spark, data_dir)
    gbt_model = experiment.training.fit("boosted", maxIter=CURVE_ROUNDS).regressor

    def compute_mse_curve(is_test: bool) -> list[float]:
        split_df = experiment.table.filter(F.col("is_test") == is_test)
        return list(
            gbt_model.evaluateEachIteration(
                experiment.training.encode(split_df), "squared"
            )
        )

    train_mse = compute_mse_curve(is_test=False)
    test_mse = compute_mse_curve(is_test=True)
    round_no = F.col("round_no")
    return create_names_df(spark, "round_no", range(1, len(test_mse) + 1)).select(
        round_no,
        F.element_at(F.lit(train_mse), round_no).alias("train_mse"),
        F.element_at(F.lit(test_mse), round_no).alias("test_mse"),
        (round_no == test_mse.index(min(test_mse)) + 1).alias("is_best"),
    )
