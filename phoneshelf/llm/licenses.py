"""Licence detection for a file tree, using only built-in Spark expressions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors. A
file that declares no licence inherits from the nearest ancestor directory with a licence file.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from phoneshelf.functions.basics import ColumnOrName, bind
from phoneshelf.llm.columns import ROW_STRUCT, pack_rows, unpack_rows
from phoneshelf.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_KEYWORDS,
    TEMPLATES,
)
from phoneshelf.operators.lookup import LookupTable
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.workspace import checkpoint

# The SPDX value for a licence that could not be determined.
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(\A|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser))?\z"
_LINE_BREAK = r"\r\n?+|\n"
_PARAGRAPH_BREAK = r"\n[ \t\r]*+\n"

Templates = Mapping[str, Sequence[str]]


def _compute_term_weights(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled ``tf`` of each unigram and bigram in a lower-case ``passage``."""

    def append_bigrams(words: Column) -> Column:
        def make_bigram(word: Column, index: Column) -> Column:
            return F.concat(word, F.lit(" "), F.get(words, index + 1))

        return F.concat(words, F.array_compact(F.transform(words, make_bigram)))

    terms = bind(
        F.regexp_extract_all("passage", F.lit(r"[\p{L}\p{N}]+"), 0), append_bigrams
    )
    grouped = df.select(*keys, F.explode(terms).alias("term")).groupBy(*keys, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, template_texts: list[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index: ``term``, ``idf`` and ``uses`` (template, L2-normalised weight)."""
    passages = F.lit([text.lower() for _, text in template_texts])
    templates = spark.range(1, numPartitions=1).select(F.posexplode(passages))
    doc_freq = F.count("*").over(Window.partitionBy("term"))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        _compute_term_weights(templates.toDF("template", "passage"), "template")
        .withColumn("idf", 1 + F.log((1 + len(template_texts)) / (1 + doc_freq)))
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "weight")).alias("uses"))
    )


def _match_templates(
    headers: DataFrame, templates: Templates, min_cosine: float
) -> DataFrame:
    """Match each ``header``'s ``passages`` and return the licence and cosine as ``declared``."""
    template_texts = [
        (name, text) for name in sorted(templates) for text in templates[name]
    ]
    # The templates already fit in driver memory, so their index is small enough to broadcast.
    index = F.broadcast(_build_template_index(headers.sparkSession, template_texts))
    passages = headers.select(
        "header", F.posexplode("passages").alias("place", "passage")
    )
    weight = F.col("tf") * F.coalesce(
        "idf", F.lit(1 + math.log(1 + len(template_texts)))
    )
    # Treat the passage as an extra template to get its squared norm from the same aggregation.
    self_posting = F.struct(F.lit(-1).alias("template"), weight.alias("weight"))
    postings = F.coalesce(F.array_append("uses", self_posting), F.array(self_posting))
    dot_products = (
        _compute_term_weights(passages, "header", "place")
        .join(index, "term", "left")
        .select("header", "place", weight.alias("own"), F.inline(postings))
        .groupBy("header", "place", "template")
        .agg(F.round(F.sum(F.col("own") * F.col("weight")), 9).alias("product"))
    )
    is_self = F.col("template") < 0
    product = F.col("product")
    best_match = F.min(F.when(~is_self, F.struct((-product).alias("loss"), "template")))
    scored = dot_products.groupBy("header", "place").agg(
        F.get(F.lit([name for name, _ in template_texts]), best_match.template).alias(
            "license"
        ),
        F.round(-best_match.loss / F.sqrt(F.max(F.when(is_self, product))), 6).alias(
            "cosine"
        ),
        best_match.loss.alias("loss"),
    )
    sort_key = F.struct(F.col("license") == ALL_RIGHTS_RESERVED, "loss", "place")
    return (
        scored.filter(F.col("cosine") >= min_cosine)
        .groupBy("header")
        .agg(F.min_by(F.struct("license", "cosine"), sort_key).alias("declared"))
    )


def _extract_passages(
    text: Column, is_license_file: Column, keywords: Sequence[str]
) -> Column:
    """Extract lines and paragraphs with a keyword, plus a licence file's full text, or null."""

    def has_keyword(passage: Column) -> Column:
        return reduce(or_, (passage.contains(keyword.lower()) for keyword in keywords))

    def find_passages(lower_text: Column) -> Column:
        parts = F.concat(
            F.split(lower_text, _LINE_BREAK), F.split(lower_text, _PARAGRAPH_BREAK)
        )
        full_text = F.array_compact(F.array(F.when(is_license_file, lower_text)))
        passages = F.array_union(full_text, F.filter(parts, has_keyword))
        return F.when(is_license_file | has_keyword(lower_text), passages)

    return bind(F.lower(text), find_passages)


def _split_path(path: ColumnOrName) -> Column:
    return F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve ``inherited`` for each ``folder`` from the nearest licence file at or above it."""
    license_info = F.struct("declared.license", "declared.cosine", "path")
    sort_key = F.struct(
        F.isnull("declared.cosine"), -F.col("declared.cosine"), "path", "declared"
    )
    folder_licenses = (
        files.filter("is_license_file")
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min_by(license_info, sort_key).alias("inherited"))
    )
    segments = _split_path("folder")
    ancestors = (
        filter_not_null(files, "folder")
        .select("folder")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .withColumn("ancestor", F.array_join(F.slice(segments, 1, F.col("depth")), "/"))
    )
    return (
        LookupTable(folder_licenses, ["ancestor"])
        .join(ancestors, "inner")
        .groupBy("folder")
        .agg(F.max_by("inherited", "depth").alias("inherited"))
    )


def scan_licenses(
    files: DataFrame,
    templates: Templates = TEMPLATES,
    *,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = 0.5,
    path_column: str = "path",
    text_column: str = "text",
) -> DataFrame:
    """Add ``license``, ``cosine``, ``origin`` and ``license_path``, and drop the text column.

    A file's header consists of every line and paragraph, anywhere in the text, that contains one of
    the ``keywords``. A licence file, such as LICENSE or COPYING.txt, is also compared in full.
    Terms are weighted by inverse document frequency across the templates. Among the passages whose
    best cosine is at least ``min_cosine``, the one with the highest matched weight is selected,
    with ties broken by position. Any licence takes precedence over a bare "all rights reserved"
    notice. Ties between templates go to the first licence in sorted order.

    ``origin`` is ``header``, ``license_file`` or ``inherited``, and ``license_path`` is the file
    that declared the licence. All four columns are null if no licence is found. An unmatched
    licence file gets ``NOASSERTION``, which is also inherited. If a directory has several licence
    files, the closest match is used, with ties broken by path.

    Texts are read once, and identical headers are scored once. A null or empty text declares no
    licence, and a file with a null path inherits none. Duplicate rows are preserved, empty input
    returns no rows, and input columns with the same names as the output columns are overwritten.
    """
    path = F.col(path_column).cast("string")
    text = F.col(text_column).cast("string")
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE), F.lit(False))
    parents = F.slice(
        _split_path(path), 1, F.greatest(F.size(_split_path(path)) - 1, F.lit(0))
    )
    packed = pack_rows(
        files,
        path=path,
        folder=F.array_join(parents, "/"),
        is_license_file=is_license_file,
        passages=_extract_passages(text, is_license_file, keywords),
    )
    scanned = checkpoint(
        packed.withColumn(ROW_STRUCT, F.col(ROW_STRUCT).dropFields(text_column))
    )
    scanned = scanned.withColumn("header", F.unhex(F.sha2(F.to_json("passages"), 256)))

    headers = (
        filter_not_null(scanned, "passages")
        .select("header", "passages")
        .dropDuplicates(["header"])
    )
    matches = LookupTable(_match_templates(headers, templates, min_cosine), ["header"])
    unknown = F.struct(
        F.lit(UNRECOGNISED).alias("license"), F.lit(None).alias("cosine")
    )
    classified = checkpoint(
        matches.join(scanned.drop("passages"), deal_by=["path"])
        .withColumn(
            "declared",
            F.coalesce("declared", F.when(F.col("is_license_file"), unknown)),
        )
        .drop("header")
    )
    resolved = LookupTable(_resolve_inherited_licenses(classified), ["folder"]).join(
        classified, deal_by=["path"]
    )

    is_declared = F.isnotnull("declared")
    declared_license = F.struct("declared.license", "declared.cosine", "path")
    license_info = F.when(is_declared, declared_license).otherwise(F.col("inherited"))
    origin = F.when(F.col("is_license_file"), "license_file").when(
        is_declared, "header"
    )
    return unpack_rows(
        resolved,
        license=license_info.license,
        cosine=license_info.cosine,
        origin=origin.when(F.isnotnull("inherited"), "inherited"),
        license_path=license_info.path,
    )
