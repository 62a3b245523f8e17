"""Models that predict a phone's price from its attributes."""

from phoneshelf.plans.pricing.evaluation import (
    boosting_error_curve,
    compare_price_models,
    price_feature_importance,
    price_model_boosted,
    price_model_forest,
    price_model_tree,
)
from phoneshelf.plans.pricing.serving import predict_missing_prices

__all__ = [
    "boosting_error_curve",
    "compare_price_models",
    "predict_missing_prices",
    "price_feature_importance",
    "price_model_boosted",
    "price_model_forest",
    "price_model_tree",
]
