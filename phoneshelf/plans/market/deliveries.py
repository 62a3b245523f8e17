"""End-to-end pipeline for raw listing files: ingestion, profiling and market analysis."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.concurrency import side_by_side
from phoneshelf.plans.exploration import profiles
from phoneshelf.plans.exploration.archive import archive_size, dedupe_listings
from phoneshelf.plans.market.prices import explore_price_relations
from phoneshelf.plans.market.report import market_questions_report
from phoneshelf.plans.storage.archive import save_archive
from phoneshelf.plans.storage.deliveries import read_listing_csv
from phoneshelf.sources.tables import save_tables, materialize_wide
from phoneshelf.sources.workspace import resolve_output_dir

_SIZE_METRICS = ["row_count", "distinct_rows", "duplicate_rows"]


def _profile_archive(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Profile the archive in ``folder``, deduplicating it once for all four output tables."""
    distinct_listings = materialize_wide(dedupe_listings(spark, folder))
    return save_tables(
        spark,
        folder,
        numeric_profile=lambda: profiles.profile_numbers(
            profiles.number_counts(distinct_listings)
        ),
        category_profile=lambda: profiles.profile_categories(
            profiles.text_counts(distinct_listings)
        ),
        missing_value_profile=partial(profiles.profile_gaps, distinct_listings),
        size_check=partial(archive_size, distinct_listings),
    )


def _select_answers(
    question: str, df: DataFrame, label_column: str, metric_column: str
) -> DataFrame:
    return df.select(F.lit(question), label_column, F.col(metric_column).cast("double"))


def analyse_listing_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_dir: str | None = None,
) -> DataFrame:
    """Ingest listing files into an archive, profile it and run the market analysis on it.

    Reads files from the ``listing_files`` table, or from ``files_dir`` if given. Writes
    ``phone_listings`` to ``out_dir``, so other jobs can use it as their ``data_dir``, along with
    the rejected records, the profiles and the output tables of ``explore_price_relations`` and
    ``market_questions_report``. Returns that report's answers plus rows for ``size``, ``missing``,
    ``mean`` and ``price_relations``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "file-analysis")
    save_archive(read_listing_csv(spark, data_dir, out_dir, files_dir), out_dir)
    market_report, correlations, profile_tables = side_by_side(
        spark,
        partial(market_questions_report, spark, out_dir, out_dir),
        partial(explore_price_relations, spark, out_dir, out_dir),
        partial(_profile_archive, spark, out_dir),
    )
    size_metrics = profile_tables["size_check"].unpivot(
        [], _SIZE_METRICS, "figure", "rows"
    )
    price_correlations = correlations.filter(F.col("column_a") == "gia_moi")
    answers = [
        market_report,
        _select_answers("size", size_metrics, "figure", "rows"),
        _select_answers(
            "missing",
            profile_tables["missing_value_profile"],
            "column_name",
            "missing_pct",
        ),
        _select_answers(
            "mean", profile_tables["numeric_profile"], "column_name", "mean_value"
        ),
        _select_answers(
            "price_relations", price_correlations, "column_b", "correlation"
        ),
    ]
    return reduce(DataFrame.union, answers)
