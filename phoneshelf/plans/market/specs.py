"""Numeric encoding of the priced listings' specifications, and their correlation with price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phoneshelf.functions import scores
from phoneshelf.operators.distributions import estimate_densities
from phoneshelf.operators.encode import build_frequency_encoding
from phoneshelf.operators.frequencies import value_counts
from phoneshelf.operators.impute import (
    FillValues,
    Mean,
    Minimum,
    fit_fills_single_pass,
    fill_nulls,
)
from phoneshelf.operators.ordering import top_n
from phoneshelf.operators.readings import Readers, Readings
from phoneshelf.operators.regression import fit_linear_regressions
from phoneshelf.operators.sampling import sample_rows
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.schema import FRONT_CAMERAS, LISTING, REAR_CAMERAS
from phoneshelf.sources.tables import read_table
from phoneshelf.sources.workspace import checkpoint

SCORES = (
    "os_score",
    "cpu_score",
    "ram",
    "bo_nho_trong",
    "dung_luong_pin",
    "screen_score",
    "kich_thuoc_man_hinh",
    "tan_so_quet",
    "do_sang_man_hinh",
    "so_the_sim",
    "battery_score",
    "cong_suat_sac",
    "front_score",
    "rear_score",
)
SAMPLE_SIZE = 1_000
SAMPLE_SEED = 7

_CPU_PARSERS: Readers = {
    "cpu": {"process_nm": scores.process_nm, "clock_ghz": scores.clock_ghz}
}
_PARSERS: Readers = {
    **_CPU_PARSERS,
    "he_dieu_hanh": {"os_score": scores.system_score},
    "loai_pin": {"battery_score": scores.battery_score},
    FRONT_CAMERAS: {"front_score": scores.camera_score},
    REAR_CAMERAS: {"rear_score": scores.camera_score},
}
_NUMERIC_FILL_RULES = {name: Mean() for name in SCORES if name in LISTING} | {
    "so_the_sim": Minimum()
}


def _compute_mean_fills(
    counts: DataFrame, *columns: str, weight: str = "weight"
) -> FillValues:
    return fit_fills_single_pass(counts, dict.fromkeys(columns, Mean()), weight)


def _with_cpu_score(df: DataFrame, means: FillValues) -> DataFrame:
    """Add ``cpu_score`` as clock speed divided by process size, mean-imputing unknown inputs."""
    cleaned = df.withColumn("clock_ghz", F.nullif("clock_ghz", F.lit(0.0)))
    return fill_nulls(cleaned, means).withColumn(
        "cpu_score", F.try_divide("clock_ghz", "process_nm")
    )


class SpecScorer:
    """Fits frequency encodings and fill values on priced listings, then scores any subset of them.

    Fitting takes one pass over the text columns and one over the numeric columns.
    """

    def __init__(self, priced_listings: DataFrame):
        counts = checkpoint(
            value_counts(priced_listings, [*_PARSERS, "loai_man_hinh"], "string")
        )
        self.texts = Readings(counts, _PARSERS)
        self.screens = build_frequency_encoding(counts, "loai_man_hinh", "screen_score")
        self.text_means = _compute_mean_fills(
            self.texts.table, "process_nm", "clock_ghz", "os_score", "battery_score"
        )
        self.fills = {
            **self.text_means,
            **_compute_mean_fills(
                _with_cpu_score(self.texts.of("cpu"), self.text_means), "cpu_score"
            ),
            **_compute_mean_fills(
                self.screens.table, "screen_score", weight="screen_score"
            ),
            **fit_fills_single_pass(priced_listings, _NUMERIC_FILL_RULES),
        }

    def score(self, listings: DataFrame) -> DataFrame:
        """Return ``row_id``, ``gia_moi`` and all ``SCORES``, with missing scores imputed."""
        encoded = self.screens.join(self.texts.add_to(listings))
        imputed = fill_nulls(_with_cpu_score(encoded, self.text_means), self.fills)
        return imputed.select(
            "row_id", "gia_moi", *(F.col(name).cast("double") for name in SCORES)
        )


def compute_spec_scores(listings: DataFrame) -> DataFrame:
    """Compute the specification scores of all priced listings."""
    priced_listings = filter_not_null(listings, "gia_moi")
    return SpecScorer(priced_listings).score(priced_listings)


def spec_correlations(listings: DataFrame) -> DataFrame:
    """Compute each score's correlation with price, ranked in descending order."""
    regressions = fit_linear_regressions(
        compute_spec_scores(listings), [(name, "gia_moi") for name in SCORES]
    )
    order_by = [F.desc_nulls_last("correlation"), "x_name"]
    return top_n(regressions, order_by, len(SCORES), "feature_rank").select(
        F.col("x_name").alias("feature"), "correlation", "feature_rank"
    )


def cpu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each priced listing's CPU as total clock speed across cores divided by process size."""
    priced_listings = filter_not_null(
        read_table(spark, data_dir, "phone_listings"), "gia_moi"
    )
    parsed_cpus = Readings.from_rows(priced_listings, _CPU_PARSERS)
    scored = _with_cpu_score(
        parsed_cpus.add_to(priced_listings),
        _compute_mean_fills(parsed_cpus.table, "process_nm", "clock_ghz"),
    )
    return scored.select("row_id", "process_nm", "clock_ghz", "cpu_score")


def encode_spec_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the priced listings' specifications as numeric features and impute missing values."""
    return compute_spec_scores(read_table(spark, data_dir, "phone_listings"))


def spec_price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the fourteen specification scores by their correlation with price."""
    return spec_correlations(read_table(spark, data_dir, "phone_listings"))


def pair_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of scored listings, small enough for scatter plots.

    The scorer is fitted on all priced listings but applied only to the sample.
    """
    priced_listings = filter_not_null(
        read_table(spark, data_dir, "phone_listings"), "gia_moi"
    )
    return SpecScorer(priced_listings).score(
        sample_rows(priced_listings, "row_id", SAMPLE_SIZE, SAMPLE_SEED)
    )


def spec_score_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curves of price and each score, for the pair plot diagonal."""
    scored = compute_spec_scores(read_table(spark, data_dir, "phone_listings"))
    return estimate_densities(checkpoint(value_counts(scored, ["gia_moi", *SCORES])))
