"""Personalised and item-to-item phone recommendations."""

from phoneshelf.plans.advice.alternatives import also_chosen_phones, similar_phones
from phoneshelf.plans.advice.ranking import learn_personal_ranking
from phoneshelf.plans.advice.wishes import recommend_for_shoppers

__all__ = [
    "also_chosen_phones",
    "learn_personal_ranking",
    "recommend_for_shoppers",
    "similar_phones",
]
