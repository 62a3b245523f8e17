"""Jobs that parse the message log into typed listings and audit the dropped data."""

from phoneshelf.plans.messages.audits import (
    parser_coverage,
    quarantine_bad_messages,
    spec_label_census,
)
from phoneshelf.plans.messages.cleaning import (
    clean_listings,
    parse_battery,
    parse_brand_and_used,
    parse_cameras,
    parse_memory,
    parse_os_and_sim,
    parse_screen,
    parse_variant_prices,
    parse_warranty_and_reviews,
)
from phoneshelf.plans.messages.history import price_change_history
from phoneshelf.plans.messages.records import (
    explode_variants,
    parse_product_messages,
    pick_spec_fields,
)

__all__ = [
    "clean_listings",
    "explode_variants",
    "parse_battery",
    "parse_brand_and_used",
    "parse_cameras",
    "parse_memory",
    "parse_os_and_sim",
    "parse_product_messages",
    "parse_screen",
    "parse_variant_prices",
    "parse_warranty_and_reviews",
    "parser_coverage",
    "pick_spec_fields",
    "price_change_history",
    "quarantine_bad_messages",
    "spec_label_census",
]
