"""Streaming price prediction for newly crawled variants."""

from pyspark.sql import DataFrame, SparkSession

from phoneshelf.plans.messages.cleaning import messages_to_listings
from phoneshelf.plans.pricing.models import PriceModel
from phoneshelf.plans.pricing.serving import publish_price_model
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.topic import Topic
from phoneshelf.sources.workspace import join_path, is_complete
from phoneshelf.streaming.consumer import Consumer


def stream_predict_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | Topic | None = None,
    progress_dir: str | None = None,
    run_seconds: int | None = None,
) -> DataFrame:
    """Append each new variant and its predicted price to the ``predicted_prices`` table.

    The first run trains ``price_model`` on the archived listings; later runs reuse that model.
    """
    consumer = Consumer.named(
        "predict-prices", spark, data_dir, out_dir, source, progress_dir, run_seconds
    )
    model_path = join_path(consumer.out_dir, "price_model")
    if not is_complete(spark, model_path):
        publish_price_model(read_table(spark, data_dir, "phone_listings"), model_path)
    predictions = PriceModel.load(model_path).price_listings(
        messages_to_listings(consumer.messages())
    )
    columns = ["msg_offset", "variant_pos", "gia_moi", "predicted_price"]
    return consumer.append_to("predicted_prices", predictions.select(*columns))
