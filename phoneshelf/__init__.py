"""Spark jobs that turn a phone shop's crawl into listings, market reports and price models."""

__version__ = "0.1.0"
