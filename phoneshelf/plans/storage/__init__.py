"""Storage jobs for delivered files, the archive, object store, warehouse and current catalog."""

from phoneshelf.plans.storage.archive import build_listing_archive
from phoneshelf.plans.storage.export import export_listings_to_store
from phoneshelf.plans.storage.warehouse import load_listing_warehouse

__all__ = [
    "build_listing_archive",
    "export_listings_to_store",
    "load_listing_warehouse",
]
