"""Jobs that turn saved shop pages into links, product records and stored listings."""

from phoneshelf.plans.crawl.catalog import daily_crawl_to_catalog

__all__ = [
    "daily_crawl_to_catalog",
]
