"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Index each document by the coordinate-value pairs of its signature. A document in too many
   singleton buckets cannot reach the match threshold with any other, which prunes most of a corpus.
2. Deduplicate the remaining documents by shingle set, then apply prefix filtering: each keeps just
   enough of its shortest posting lists to share at least one with every possible match.
3. Assign each posting list a *leader*, a nearby representative document. Lists with the same leader
   form a candidate group. Texts are shuffled to groups, about once each, not to every list or pair.
4. Within each tile, count collisions, verify matches on the full sets, and return one row per
   document, never pairs. A group too large for one tile is split into blocks that each also get its
   most representative document, the *pivot*. Connected components merge the results.
5. Any match missed across blocks must depend on shared shingles that the pivot lacks, so large
   groups are regrouped by those shingles into much smaller ones, and step 4 repeats.
6. In any group that is still oversized, compare the *unmatched* documents, those outside its
   largest component, against all of its blocks. No match is lost, and the cost of a group of exact
   or near duplicates stays linear in its size.
"""

import itertools

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from phoneshelf.llm.columns import (
    pack_rows,
    unpack_rows,
    encode_utf8,
    apply_batch_kernel,
)
from phoneshelf.llm.components import connected_components
from phoneshelf.llm.kernels.minhash import MinHasher
from phoneshelf.operators.lookup import LookupTable, SizedTable, salted_join
from phoneshelf.operators.shaping import filter_not_null
from phoneshelf.sources.tables import materialize_wide
from phoneshelf.sources.workspace import checkpoint

BLOCK_SHINGLES = 1 << 18
# Fixed per-document overhead, in shingles. Limits the number of short documents in a block.
_DOCUMENT_WEIGHT = 256
# Multiple of the prefix length checked by the initial filter. The value does not affect recall.
_PREFIX_SCREEN_FACTOR = 1.5
# Regroup at most this many times, and only while some group has more than _FEW_BLOCKS blocks.
_REGROUPINGS = 3
_FEW_BLOCKS = 8

_MEMBER_COLUMNS = ["doc", "size", "standing"]


def _count_singleton_buckets(df: DataFrame, buckets: Column) -> DataFrame:
    """Count each ``doc``'s singleton ``buckets`` as ``alone``, omitting documents with none."""
    return (
        df.select("doc", F.explode(buckets).alias("list"))
        .groupBy("list")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("length"))
        .filter(F.col("length") == 1)
        .groupBy("doc")
        .agg(F.count("*").alias("alone"))
    )


def _find_candidates(sketches: DataFrame, hasher: MinHasher) -> DataFrame:
    """Return one ``doc`` per shingle set, pruning those whose prefix is all singleton buckets."""
    valid_sketches = filter_not_null(sketches, "doc", "fingerprint")
    buckets = F.slice("signature", 1, int(_PREFIX_SCREEN_FACTOR * hasher.prefix))
    unique_docs = _count_singleton_buckets(valid_sketches, buckets).filter(
        F.col("alone") >= hasher.prefix
    )
    return (
        valid_sketches.join(unique_docs, "doc", "left_anti")
        .groupBy("fingerprint", "signature", "size")
        .agg(F.min("doc").alias("doc"))
    )


def _filter_shared_postings(postings: DataFrame, *aggregates: Column) -> DataFrame:
    """Drop singleton posting lists, and add each ``list``'s ``length`` and other ``aggregates``."""
    list_stats = postings.groupBy("list").agg(F.count("*").alias("length"), *aggregates)
    shared = checkpoint(list_stats.filter(F.col("length") > 1))
    return salted_join(postings, shared, ["list"], deal_by=["doc"], counted_in="length")


def _build_prefixes(candidates: DataFrame, hasher: MinHasher) -> DataFrame:
    """Compute each ``doc``'s ``prefix`` of shared lists and representativeness (``standing``)."""
    postings = candidates.select("doc", "size", F.explode("signature").alias("list"))
    # Singleton lists are a document's shortest, so they already count towards its prefix length.
    prefix = F.slice("shared.list", 1, F.size("shared") - hasher.least_collisions + 1)
    return (
        _filter_shared_postings(postings)
        .groupBy("doc", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("length", "list"))).alias("shared"),
            F.struct(F.sum("length").alias("collisions"), "doc").alias("standing"),
        )
        .filter(F.size("shared") >= hasher.least_collisions)
        .select("doc", "size", "standing", prefix.alias("prefix"))
    )


def _assign_candidate_groups(prefixes: DataFrame) -> DataFrame:
    """Map each ``doc`` to the ``leader`` of each of its lists, so possible matches share a leader.

    A posting list's head is its most representative document, and its leader is the most
    representative head among that document's lists. The second step merges the many overlapping
    lists of a large cluster.
    """
    postings = prefixes.select(*_MEMBER_COLUMNS, F.explode("prefix").alias("list"))
    shared = _filter_shared_postings(postings, F.max("standing").alias("head"))
    doc_heads = checkpoint(
        shared.groupBy(*_MEMBER_COLUMNS).agg(F.collect_set("head").alias("heads"))
    )
    leaders = doc_heads.select("doc", F.array_max("heads").doc).toDF("head", "leader")
    exploded_heads = doc_heads.select(
        *_MEMBER_COLUMNS, F.explode("heads.doc").alias("head")
    )
    return (
        LookupTable(leaders, ["head"])
        .join(exploded_heads, "inner")
        .drop("head")
        .distinct()
    )


def _count_blocks(
    num_shingles: Column, num_docs: Column, block_shingles: int
) -> Column:
    """Return the number of blocks needed for the given shingle and document counts."""
    weight = num_shingles + _DOCUMENT_WEIGHT * num_docs
    return F.least(F.ceil(weight / block_shingles), num_docs).cast("int")


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _assign_block_tiles(members: DataFrame, oversized_groups: LookupTable) -> DataFrame:
    """Assign one tile per block, replicating an oversized group's ``pivot`` to all its tiles."""
    num_blocks = F.coalesce("blocks", F.lit(1))
    hashed_block = F.array(F.pmod(F.hash("doc", "leader"), num_blocks))
    block_ids = F.when(
        F.col("doc") == F.col("pivot"), _index_range(num_blocks)
    ).otherwise(hashed_block)
    return (
        oversized_groups.join(members)
        .select("leader", "pivot", "doc", "root", F.explode(block_ids).alias("block"))
        .withColumn("tile", F.col("block"))
    )


def _assign_unmatched_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign a tile to each pair of a group's blocks where at least one has unmatched documents."""
    size, num_docs = F.sum("size"), F.sum("docs")
    core = F.max(F.struct("size", "docs", "root"))
    layouts = (
        members.groupBy("leader", "root")
        .agg(size.alias("size"), F.count("*").alias("docs"))
        .groupBy("leader")
        .agg(
            core.root.alias("core"),
            _count_blocks(core.size, core.docs, block_shingles).alias("core_blocks"),
            _count_blocks(size - core.size, num_docs - core.docs, block_shingles).alias(
                "stray_blocks"
            ),
        )
    )
    is_unmatched = F.col("root") != F.col("core")
    doc_hash = F.hash("leader", "doc")
    unmatched_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    block = F.when(is_unmatched, F.pmod(doc_hash, unmatched_blocks)).otherwise(
        unmatched_blocks + F.pmod(doc_hash, core_blocks)
    )
    paired_block = F.explode(
        _index_range(
            F.when(is_unmatched, unmatched_blocks + core_blocks).otherwise(
                unmatched_blocks
            )
        )
    )
    return (
        LookupTable(layouts.filter(unmatched_blocks > 0), ["leader"])
        .join(members, "inner")
        .select(
            "leader", "doc", "root", block.alias("block"), paired_block.alias("partner")
        )
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
    )


def _group_by_tile(seats: DataFrame, texts: DataFrame) -> GroupedData:
    return salted_join(checkpoint(seats), texts, ["doc"]).groupBy("leader", "tile")


def _compare(seats: DataFrame, texts: DataFrame, hasher: MinHasher) -> DataFrame:
    """Map each tile assignment's root (``node``) to the smallest connected root in its tile."""

    def connect(tile: pa.Table) -> pa.Table:
        return pa.table({"node": tile["root"], "component": hasher.connect(tile)})

    return _group_by_tile(seats, texts).applyInArrow(
        connect, "node bigint, component bigint"
    )


def _find_distinctive_shingles(
    seats: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Find the ``shingles`` that best distinguish each text in a tile from its group's pivot."""

    def extract_shingles(tile: pa.Table) -> pa.Table:
        tile_texts = tile["text"].to_pylist()
        shingles = hasher.peculiarities(
            tile_texts, tile_texts[tile["doc"].index(tile["pivot"][0]).as_py()]
        )
        return tile.select(["leader", "doc"]).append_column(
            "shingles", pa.array(shingles)
        )

    output_schema = "leader bigint, doc bigint, shingles array<bigint>"
    return _group_by_tile(seats, texts).applyInArrow(extract_shingles, output_schema)


def _regroup_candidates(member_shingles: DataFrame, hasher: MinHasher) -> DataFrame:
    """Split oversized groups so that matching documents that differ in ``root`` share a group.

    The later a text's first shared shingle appears, the smaller the possible overlap, which puts an
    upper bound (``reach``) on the size of a match. The smaller document of a matching pair is also
    within its own bound.
    """
    size, reach = F.col("size"), F.col("reach")
    postings = member_shingles.select(
        *_MEMBER_COLUMNS, "root", F.posexplode("shingles").alias("place", "list")
    )
    max_size = F.ceil((size - F.col("place")) * float(1 + 1 / hasher.threshold)) - size
    min_size = F.min(F.when(size <= reach, size)).alias("smallest")
    eligible = checkpoint(
        _filter_shared_postings(
            postings.withColumn("reach", max_size).drop("place"), min_size
        )
        .filter(reach >= F.col("smallest"))
        .select(*_MEMBER_COLUMNS, "root", "list")
    )
    leader = F.when(F.min("root") < F.max("root"), F.max("standing").doc).alias(
        "leader"
    )
    return (
        filter_not_null(_filter_shared_postings(eligible, leader), "leader")
        .select("leader", *_MEMBER_COLUMNS, "root")
        .distinct()
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col("doc") == F.col("node"), "left")
    return joined.withColumn("root", F.coalesce("component", "doc")).drop(
        *components.columns
    )


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per member document."""
    member_ids = SizedTable(members.select("doc").distinct())
    has_word = F.col("text").cast("string").rlike(r"[^\x20\x09-\x0D]")
    texts_by_doc = texts.join(member_ids.hinted, "doc", "left_semi").groupBy("doc")
    return checkpoint(
        texts_by_doc.agg(F.min(F.when(has_word, F.col("text"))).alias("text"))
    )


def _find_oversized_groups(members: DataFrame, block_shingles: int) -> LookupTable:
    layouts = members.groupBy("leader").agg(
        _count_blocks(F.sum("size"), F.count("*"), block_shingles).alias("blocks"),
        F.max("standing").doc.alias("pivot"),
    )
    return LookupTable(layouts.filter(F.col("blocks") > 1), ["leader"])


def _find_components(
    members: DataFrame, texts: DataFrame, hasher: MinHasher, block_shingles: int
) -> DataFrame:
    """Return the connected components of all verified matches, as ``node`` and ``component``."""
    members, texts = members.withColumn("root", F.col("doc")), _get_member_texts(
        members, texts
    )
    components = members.select("doc", "root").limit(0)

    def merge_components(seats: DataFrame) -> DataFrame:
        edges = _compare(seats, texts, hasher).union(components)
        return connected_components(edges, *edges.columns)

    for iteration in itertools.count():
        oversized_groups = _find_oversized_groups(members, block_shingles)
        tile_assignments = _assign_block_tiles(members, oversized_groups)
        components = merge_components(tile_assignments)
        if oversized_groups.is_empty:
            return components
        oversized_members = _with_roots(
            members.join(oversized_groups.hinted, "leader", "left_semi"), components
        )
        texts = _get_member_texts(oversized_members, texts)
        large_groups = oversized_groups.table.filter(F.col("blocks") > _FEW_BLOCKS)
        if iteration == _REGROUPINGS or large_groups.isEmpty():
            return merge_components(
                _assign_unmatched_tiles(oversized_members, block_shingles)
            )
        shingles = _find_distinctive_shingles(
            filter_not_null(tile_assignments, "pivot"), texts, hasher
        )
        member_shingles = checkpoint(
            shingles.join(oversized_members, ["leader", "doc"])
        )
        members = materialize_wide(_regroup_candidates(member_shingles, hasher))


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
    seed: int = 0,
) -> DataFrame:
    """Return each row's integer id with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text's shingle set contains its
    distinct sequences of ``shingle_words`` words; a shorter text forms a single shingle. Two texts
    match if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest id
    in the connected component, and that document is kept. Every match is verified on the full sets
    of 64-bit shingle hashes. The false negative rate exactly at the threshold is one in a million.

    Null or blank texts have no shingles and never match, and long texts are not truncated. Rows
    with a null id never match and are kept. Rows with the same id are treated as copies of one
    document, and each gets an output row. Empty input returns no rows. Other columns are not read.
    """
    hasher = MinHasher(threshold, shingle_words, seed)
    texts = documents.select(
        F.col(id_column).cast("bigint"), encode_utf8(text_column)
    ).toDF("doc", "text")
    sketch_schema = "size bigint, fingerprint binary, signature array<bigint>"
    sketched = apply_batch_kernel(texts, F.col("text"), hasher.sketches, sketch_schema)
    sketches = materialize_wide(sketched.drop("text"))

    candidates = checkpoint(_find_candidates(sketches, hasher))
    members = materialize_wide(
        _assign_candidate_groups(checkpoint(_build_prefixes(candidates, hasher)))
    )
    clusters = _with_roots(
        candidates, _find_components(members, texts, hasher, block_shingles)
    )
    doc = F.col("doc")
    component = F.when(doc.isNotNull(), F.coalesce("root", doc))
    return (
        LookupTable(clusters.select("fingerprint", "root"), ["fingerprint"])
        .join(sketches.drop("signature"))
        .select(doc, "size", component, F.equal_null(doc, component))
        .toDF(id_column, "n_shingles", "component_id", "kept")
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    id_column: str = "doc_id",
    **options,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, unchanged and deduplicated by id."""
    flagged = find_near_duplicates(documents, threshold, id_column=id_column, **options)
    duplicates = (
        flagged.groupBy(F.col(id_column).alias("doc"))
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~F.col("kept") | (F.col("rows") > 1))
    )
    packed = pack_rows(documents, doc=F.col(id_column).cast("bigint"))
    joined = packed.join(SizedTable(duplicates.drop("rows")).hinted, "doc", "left")
    deduplicated = joined.filter("kept").dropDuplicates(["doc"])
    return unpack_rows(joined.filter(F.isnull("kept")).union(deduplicated))
