"""Group near duplicates using an inverted-index join on MinHash signature coordinates.

1. Documents are deduplicated by shingle set, and each set is indexed under its tokens: the pairs
   of a coordinate and its MinHash value.
2. Tokens are ordered by posting list length for prefix filtering. Two sets with enough collisions
   share a token in their prefixes, so the longest lists of each set are skipped.
3. Each set is compared with its anchor, the most typical set in its prefix lists. This resolves
   most groups, of any size, with one comparison per member.
4. Each anchor's sets are split into two cells: matched (``settled``) and unmatched. Unresolved
   pairs, within unmatched cells and between cells that share a prefix list, are joined exactly in
   bounded tiles.
5. Connected components turn the verified edges into groups.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewise.llm.columns import (
    DOCUMENT_KEY,
    document_order,
    with_document_key,
    join_deduplicated,
)
from placewise.llm.components import connected_components
from placewise.llm.list_merging import links_in_tiles
from placewise.llm.minhash import MinHashConfig
from placewise.llm.tiles import map_tiles
from placewise.operators.lookup import LookupTable, with_group_aggregates
from placewise.operators.pruning import filter_possible_matches
from placewise.workspace import materialize, materialize_as_parquet

_BLOCK_SHINGLES = 250_000


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the first document of each non-empty set. Its row number is the set's ``id``."""
    first = F.min(F.struct(*document_order(), "id", "signature")).alias("first")
    sets = sketches.filter("n_shingles > 0").groupBy("set_hash")
    return sets.agg(first, F.count("*").alias("copies")).select(
        "set_hash", "copies", "first.*"
    )


def _build_prefix_postings(sets: DataFrame, min_collisions: int) -> DataFrame:
    """Return the set's ``id`` and ``typicality`` for each prefix ``token`` shared by several sets.

    Tokens unique to one set would sort first in every prefix and cannot collide. The rest of the
    prefix is therefore all shared tokens except the ``min_collisions - 1`` most frequent.
    """
    postings = sets.select("id", F.explode("signature").alias("token"))
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("group_rows", "token")))[
        "token"
    ]
    prefix = F.slice("shared", 1, F.size("shared") - min_collisions + 1)
    return (
        with_group_aggregates(postings, ["token"], min_rows=2)
        .groupBy("id")
        .agg(
            tokens_by_frequency.alias("shared"),
            F.sum(F.log("group_rows")).alias("typicality"),
        )
        .filter(F.size("shared") >= min_collisions)
        .select("id", "typicality", F.explode(prefix).alias("token"))
    )


def _assign_anchors(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``prefix``, ``anchor`` and ``followers`` count for each set sharing a prefix list."""
    most_typical = F.max(F.struct("typicality", "id")).alias("leader")
    anchored = materialize_as_parquet(
        with_group_aggregates(postings, ["token"], most_typical, min_rows=2)
        .groupBy("id")
        .agg(
            F.collect_list("token").alias("prefix"),
            F.max("leader")["id"].alias("anchor"),
        )
        .join(sets.select("id", *DOCUMENT_KEY), "id")
    )
    return anchored.join(
        anchored.groupBy("anchor").count().toDF("id", "followers"), "id", "left"
    )


def _with_shingles(
    sets: DataFrame, documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    texts = filter_possible_matches(
        with_document_key(documents).select(*DOCUMENT_KEY, "text"), sets, "digest"
    )
    joined = join_deduplicated(texts, sets)
    sketched = joined.withColumn("sketch", config.sketch("text", with_shingles=True))
    return sketched.select(
        "id", "anchor", "followers", "prefix", "sketch.signature", "sketch.shingles"
    )


def _assign_home_cells(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign each candidate a ``home`` cell, and flag it ``settled`` if it matches its anchor."""
    anchors = candidates.filter("followers > 0").select(
        F.col("id").alias("anchor"),
        F.col("signature").alias("its_signature"),
        F.col("shingles").alias("its_shingles"),
        "followers",
    )
    collisions = F.size(F.array_intersect("signature", "its_signature"))
    sets = F.array_intersect("shingles", "its_shingles"), "shingles", "its_shingles"
    is_similar = config.holds(*(F.size(shingles).cast("long") for shingles in sets))
    return (
        LookupTable(anchors, ["anchor"], row_counts="followers")
        .attach(candidates.drop("followers"), "inner")
        .withColumn("settled", (collisions >= config.least_collisions) & is_similar)
        .withColumn("home", 2 * F.col("anchor") + F.col("settled").cast("int"))
        .drop("its_signature", "its_shingles")
    )


def _assign_probe_cells(members: DataFrame) -> DataFrame:
    """Return ``id`` and ``cell`` for every cell that a set must probe.

    A set probes the higher-ranked cells in its prefix lists, plus its own cell if unmatched.
    Cells are ranked by their anchor's ``followers`` count, so the smaller side is replicated.
    """
    home_cell = F.struct("followers", "home").alias("own")
    postings = members.select(
        "id", "settled", home_cell, F.explode("prefix").alias("token")
    )
    token_cells = materialize_as_parquet(
        postings.select("token", F.col("own").alias("other")).distinct()
    )
    unresolved = postings.join(token_cells, "token").filter(
        "other > own OR other = own AND NOT settled"
    )
    return unresolved.select("id", F.col("other.home").alias("cell")).distinct()


def _find_duplicate_edges(
    documents: DataFrame, sets: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    postings = materialize_as_parquet(
        _build_prefix_postings(sets, config.least_collisions)
    )
    # Parquet is read in batches of thousands of rows, too large for the shingle sets of long texts.
    candidates = materialize(
        _with_shingles(_assign_anchors(postings, sets), documents, config)
    )
    members = materialize(_assign_home_cells(candidates, config))
    tile_edges = map_tiles(
        members.withColumn("cell", F.col("home")),
        materialize(members.join(_assign_probe_cells(members), "id")),
        partial(links_in_tiles, config),
        "id long, other long",
        block_shingles,
        F.size("shingles") + config.coordinates,
    )
    return members.filter("settled").select("id", "anchor").unionAll(tile_edges)


def _assign_duplicate_groups(
    documents: DataFrame, config: MinHashConfig, block_shingles: int
) -> DataFrame:
    """Return each row's key and ``n_shingles``, and its group's ``first`` document and ``size``."""
    sketches = with_document_key(documents).select(
        *DOCUMENT_KEY, config.sketch("text").alias("sketch")
    )
    row_id = F.monotonically_increasing_id().alias("id")
    sketches = materialize_as_parquet(
        sketches.select(row_id, *DOCUMENT_KEY, "sketch.*")
    )
    sets = materialize_as_parquet(_deduplicate_shingle_sets(sketches))
    roots = connected_components(
        _find_duplicate_edges(documents, sets, config, block_shingles)
    )

    sort_key = F.struct(*document_order())
    sets_with_roots = sets.join(roots, F.col("id") == F.col("node"), "left").select(
        "set_hash",
        "copies",
        sort_key.alias("itself"),
        F.coalesce("root", "id").alias("root"),
    )
    aggregates = F.min("itself").alias("first"), F.sum("copies").alias("size")
    groups = with_group_aggregates(
        materialize_as_parquet(sets_with_roots), ["root"], *aggregates
    ).filter("size > 1")
    groups = LookupTable(
        groups.drop("itself", "root", "group_rows"), ["set_hash"], row_counts="copies"
    )
    return groups.attach(sketches.drop("signature")).withColumns(
        {"first": F.coalesce("first", sort_key), "size": F.coalesce("size", F.lit(1))}
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for every row.

    Text is split on whitespace, with A-Z lowercased. Every edge is verified on the full shingle
    sets of the whole texts, and each component is identified by its smallest id.
    ``block_shingles`` bounds the data a task holds in memory and does not affect the result.

    A text shorter than a shingle yields one shingle. A null, empty or blank text yields none and
    forms a singleton group. Duplicate rows are treated like any other duplicates. Null ids sort
    last, so ``component_id`` is null only if all ids in the component are. Other columns are
    ignored, and empty input gives an empty result.
    """
    return _assign_duplicate_groups(documents, config, block_shingles).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        F.col("size").alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the first document of each group, with all columns. Duplicate rows are kept once."""
    grouped = _assign_duplicate_groups(documents, config, _BLOCK_SHINGLES)
    first_keys = grouped.filter(F.col("first") == F.struct(*document_order())).select(
        *DOCUMENT_KEY
    )
    return join_deduplicated(
        with_document_key(documents).drop("text"), first_keys, "left_semi"
    ).select("row.*")
