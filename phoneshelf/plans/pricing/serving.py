"""Publish a price model and run batch inference on unseen listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.plans.pricing.features import TARGET, model_table
from phoneshelf.plans.pricing.models import PriceModel, TrainingSet
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import (
    checkpoint,
    join_path,
    mark_complete,
    resolve_output_dir,
)

# On the archive, one tree is nearly as accurate as the ensembles with a tenth of the data passes.
SERVING_KIND = "tree"


def publish_price_model(
    listings: DataFrame, path: str, kind: str = SERVING_KIND
) -> None:
    """Train on the full model table, save the model, then write a commit marker."""
    TrainingSet(checkpoint(model_table(listings))).fit(kind).save(path)
    mark_complete(listings.sparkSession, path)


def predict_missing_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    kind: str = SERVING_KIND,
) -> DataFrame:
    """Train a model, save it as ``price_model`` and score every listing with a null price."""
    listings = read_table(spark, data_dir, "phone_listings")
    path = join_path(
        resolve_output_dir(spark, out_dir, "missing-prices"), "price_model"
    )
    publish_price_model(listings, path, kind)
    predictions = PriceModel.load(path).price_listings(
        listings.filter(F.isnull(TARGET))
    )
    return predictions.select("row_id", "gia_cu", "predicted_price")
