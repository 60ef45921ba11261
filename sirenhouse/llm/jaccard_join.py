"""Exact metric-space self-join of documents on the Jaccard distance of their word shingles.

Pivots partition the distinct sets into Voronoi regions, and triangle-inequality windows replicate the sets near a
boundary. Regions are joined recursively: by Spark while they are too large for one task, then within the task (see
`regions` for the proof). See Jacox and Samet, "Metric Space Similarity Joins", 2008, and Silva and Reed, "Exploiting
MapReduce-based Similarity Joins", 2012.

Unrelated texts are all at distance 1 from each other, so a few random pivots would put every text in every window.
The first level therefore uses MinHash bucketing to select a pivot near every set. Nearly all distances to these
pivots are 1, so each set is compared only with the pivots that share one of its MinHash buckets, to find its home
region, and with the pivots of regions that share one of its rare atoms. MinHash affects only performance; the result
is always exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    first,
    forall,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from sirenhouse.llm.memory import release_session_memory
from sirenhouse.llm.regions import (
    PIVOTS_PER_SPLIT,
    EPSILON,
    MAX_SPLIT_FRACTION,
    ShingleSets,
    join_tile,
    pair_distances,
)
from sirenhouse.llm.shingles import document_key, build_shingle_profiles
from sirenhouse.operators.components import connected_components
from sirenhouse.operators.joins import hash_bucket, join_lookup
from sirenhouse.operators.ordering import top_rows
from sirenhouse.scratch import materialize, materialize_observed

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
PIVOT_CANDIDATES = 8
# A set's load is its atom count plus SET_OVERHEAD. A region or slice within MAX_TASK_LOAD is joined in one task.
SET_OVERHEAD = 64
MAX_TASK_LOAD = 2**19


def jaccard_join(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold_pct` percent.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the connected component)
    and n_links (the number of other rows it matches). Words are split on ASCII whitespace, and only A to Z are
    lowercased. Shingles are compared by a 64-bit hash.

    A text shorter than `width` words is a single shingle. A null or blank text has no shingles and matches nothing.
    Rows with a duplicate or null doc_id are treated as ordinary documents, and a component with only null doc_ids has
    a null component_id. Other columns are ignored.
    """
    return _find_components(documents, threshold_pct, width, task_load).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
        "n_links",
    )


def keep_one_per_group(
    documents: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    width: int = SHINGLE_WORDS,
    task_load: int = MAX_TASK_LOAD,
) -> DataFrame:
    """Deduplicate documents, keeping the full row with the smallest doc_id in each `jaccard_join` component.

    Null doc_ids sort last. If several rows have the same doc_id and text, only one is kept.
    """
    duplicate_keys, metrics = materialize_observed(
        _find_components(documents, threshold_pct, width, task_load)
        .groupBy("key", (col("key") == col("first")).alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
        .drop("count"),
        repeated=count_if("stays"),
    )
    # Rows with the same key may be identical in every column, so salt the join by input partition ID.
    salt = spark_partition_id().alias("spread")
    keyed = documents.select(
        document_key().alias("key"), salt, struct("*").alias("document")
    )
    deduplicated = join_lookup(
        keyed, duplicate_keys, ["key"], spread_by=["spread"], how="left_anti"
    )
    if metrics["repeated"]:
        exact_duplicates = join_lookup(
            keyed,
            duplicate_keys.filter("stays"),
            ["key"],
            spread_by=["spread"],
            how="left_semi",
        )
        deduplicated = deduplicated.unionByName(
            exact_duplicates.dropDuplicates(["key"])
        )
    return deduplicated.select("document.*")


def _find_components(
    documents: DataFrame, threshold_pct: int, width: int, task_load: int
) -> DataFrame:
    """Return each document's key, size and n_links, plus the smallest key in its component as `first`."""
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    profiles = materialize(build_shingle_profiles(documents, width, threshold_pct))
    sets = materialize(_deduplicate_sets(profiles))
    members = materialize(_assign_initial_regions(sets, threshold_pct))
    release_session_memory(documents.sparkSession)
    edges = materialize(
        reduce(DataFrame.unionByName, _join_regions(members, threshold_pct, task_load))
    )

    components = connected_components(edges).join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node"
    )
    labelled = materialize(
        sets.join(components, "node", "left").select(
            "digest",
            "first",
            coalesce("component", "node").alias("component"),
            (col("set.copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        )
    )
    min_keys = materialize(
        labelled.groupBy("component").agg(_min_document_key("first"))
    )
    digest_lookup = materialize(
        join_lookup(
            labelled.drop("first"), min_keys, ["component"], spread_by=["digest"]
        ).drop("component")
    )
    release_session_memory(documents.sparkSession)
    return join_lookup(
        profiles.select("row", "key", "size", "digest"),
        digest_lookup,
        ["digest"],
        spread_by=["row"],
    ).select(
        "key",
        "size",
        coalesce("first", "key").alias("first"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _min_document_key(key: str) -> Column:
    return min_by(key, struct(col(key)["doc_id"].isNull(), key)).alias("first")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Merge identical candidate sets into one node, dropping atoms that occur in no other set."""
    merged = (
        profiles.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("row").alias("node"),
            count("*").alias("copies"),
            _min_document_key("key"),
            *(
                first(name).alias(name)
                for name in ("size", "atoms", "starts", "holders")
            ),
        )
        .withColumn(
            "own",
            F.size(F.filter("holders", lambda doc_freq: doc_freq == col("copies"))),
        )
    )
    shared_atom_cols = {
        name: F.slice(name, col("own") + 1, F.size(name))
        for name in ("atoms", "starts", "holders")
    }
    set_struct = struct("node", "copies", "size", "atoms", "starts")
    return merged.withColumns(shared_atom_cols).select(
        "node", "digest", "first", "holders", set_struct.alias("set")
    )


def _distance(set_col: str, other: str) -> Column:
    # Mark the UDF as nondeterministic so that Spark does not evaluate it again for a filter on its result.
    return arrow_udf(pair_distances, "double").asNondeterministic()(set_col, other)


def _assign_initial_regions(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each set to its nearest pivot's region and replicate it to the neighbouring regions in its window."""
    # Prefix filter: matching sets share an atom that starts within the rarest (100 - threshold_pct)% of both.
    prefix_length = F.size(
        F.filter(
            "set.starts",
            lambda start: 100 * start.cast("long")
            <= (100 - threshold_pct) * col("set.size"),
        )
    )
    sets = sets.withColumn("rare", prefix_length).filter(col("rare") > 0)

    candidates = materialize(_leaders(sets))
    pivot_nodes = candidates.select(col("leaders")[0].alias("node"))
    pivots = materialize(
        sets.join(pivot_nodes.distinct(), "node")
        .select("node", "set")
        .toDF("pivot", "pivot_set")
    )

    def add_pivot_distance(df: DataFrame) -> DataFrame:
        with_pivot = join_lookup(df, pivots, ["pivot"], spread_by=["node"], how="inner")
        return with_pivot.withColumn("distance", _distance("set", "pivot_set")).drop(
            "pivot_set"
        )

    assignments = materialize(
        add_pivot_distance(
            sets.join(candidates, "node").withColumn("pivot", explode("leaders"))
        )
        .groupBy("node")
        .agg(
            first("set").alias("set"),
            first("rare").alias("rare"),
            F.min(_pivot_assignment()).alias("nearest"),
        )
    )
    replicas = add_pivot_distance(
        assignments.join(_neighbouring_regions(assignments, threshold_pct), "node")
    )
    empty_path_cols = {
        "region": array().cast("array<long>"),
        "radii": array(),
        "homes": array(),
    }
    return _filter_to_pivot_windows(
        assignments.select("*", "nearest.*")
        .unionByName(replicas)
        .withColumns(empty_path_cols),
        1 - threshold_pct / 100,
    )


def _leaders(sets: DataFrame) -> DataFrame:
    """Return each node's candidate pivots as `leaders`, ordered by descending bucket size. The first becomes a pivot.

    Buckets are weighted MinHashes of the atoms that are about as frequent as a set's last rare atom. Near-duplicates
    share buckets regardless of how many there are. Each bucket's candidate is the set with the lowest fraction of
    unique text.
    """
    ends = array_append(
        F.slice("set.starts", 2, F.size("set.starts")), col("set.size").cast("int")
    )
    atoms = arrays_zip(
        col("set.atoms"), col("set.starts"), ends.alias("ends"), "holders"
    )
    typical_atoms = F.filter(
        atoms,
        lambda atom: (atom["holders"] / col("holders")[col("rare") - 1]).between(
            0.5, 2
        ),
    )

    def compute_minhash(seed: Column) -> Column:
        def compute_weighted_hash(atom: Column) -> Column:
            uniform = (
                shiftrightunsigned(xxhash64(seed, atom["atoms"]), 12) + 0.5
            ) / 2.0**52
            return -log(uniform) / (atom["ends"] - atom["starts"])

        return array_min(transform("typical", compute_weighted_hash))

    priority = struct(
        (col("set.starts")[0] / col("set.size")).alias("own_share"), "node"
    )
    minhashes = explode(
        transform(sequence(lit(1), lit(PIVOT_CANDIDATES)), compute_minhash)
    ).alias("ballot")
    bucketed = materialize(
        sets.withColumn("typical", typical_atoms).select(
            "node", priority.alias("merit"), minhashes
        )
    )
    bucket_rank = struct(-count("*"), min_by("node", "merit").alias("leader")).alias(
        "standing"
    )
    return (
        join_lookup(
            bucketed,
            materialize(bucketed.groupBy("ballot").agg(bucket_rank)),
            ["ballot"],
            spread_by=["node"],
        )
        .groupBy("node")
        .agg(
            array_distinct(sort_array(collect_list("standing"))["leader"]).alias(
                "leaders"
            )
        )
    )


def _neighbouring_regions(assignments: DataFrame, threshold_pct: int) -> DataFrame:
    """For each node, return the `pivot` of every other region where a set of compatible size shares a rare atom.

    Sets assigned to the remaining regions cannot match the node, so only these regions' windows need to be checked.
    """
    size = col("size")
    rare_atoms = F.slice(arrays_zip("set.atoms", "set.starts"), 1, col("rare"))
    postings = assignments.select(
        "node", "nearest.pivot", "set.size", inline(rare_atoms).alias("atom", "start")
    )
    # Positional filter: if this is the first shared atom, the shingles from here on bound the intersection size.
    postings = postings.withColumn(
        "largest_partner",
        ceil((size - col("start")) * (100 + threshold_pct) / threshold_pct) - size,
    )
    regions = postings.groupBy("atom", col("pivot").alias("other")).agg(
        F.min("size").alias("their_size"),
        F.max("largest_partner").alias("their_largest_partner"),
    )
    # Both sides come straight from a shuffle, so AQE can split partitions skewed by a frequent atom.
    return (
        postings.join(regions.hint("merge"), "atom")
        .filter(col("other") != col("pivot"))
        .filter(
            (col("their_size") <= col("largest_partner"))
            & (size <= col("their_largest_partner"))
        )
        .select("node", col("other").alias("pivot"))
        .distinct()
    )


def _pivot_assignment() -> Column:
    return struct("distance", "pivot")


def _filter_to_pivot_windows(distances: DataFrame, link_distance: float) -> DataFrame:
    """Keep each set's rows for its `nearest` pivot and the pivots in its window. Regions are keyed by pivot path."""
    return distances.filter(
        col("distance") <= col("nearest.distance") + link_distance + EPSILON
    ).select(
        array_append("region", col("pivot")).alias("region"),
        "node",
        "set",
        array_append("radii", col("nearest.distance")).alias("radii"),
        array_append("homes", col("pivot") == col("nearest.pivot")).alias("homes"),
        (F.size("set.atoms") + SET_OVERHEAD).alias("load"),
    )


def _join_regions(
    members: DataFrame, threshold_pct: int, task_load: int
) -> Iterator[DataFrame]:
    """Yield the edges (node, other, links) of all regions, recursively splitting those too large for one task."""
    link_distance = 1 - threshold_pct / 100
    # Sets within half the link distance of their pivot all match each other.
    is_central = forall("homes", lambda is_home: is_home) & (
        element_at("radii", -1) <= link_distance / 2 - EPSILON
    )
    members = members.withColumn("central", is_central)
    region_stats, metrics = materialize_observed(
        members.groupBy("region")
        .agg(
            count("*").alias("sets"),
            F.sum("load").alias("region_load"),
            F.sum(when(col("central"), col("load")).otherwise(0)).alias("central_load"),
            F.sum(when(col("central"), col("set.copies"))).alias("central_copies"),
            F.min(when(col("central"), col("node"))).alias("central_node"),
        )
        .filter(col("sets") > 1),
        large=count_if(col("region_load") > task_load),
    )
    members = join_lookup(
        members, region_stats, ["region"], spread_by=["node"], how="inner"
    )
    if not metrics["large"]:
        yield _join_in_tiles(members, threshold_pct, task_load)
        return

    child_members, split_regions = _split(
        members.filter(col("region_load") > task_load), link_distance
    )
    unsplit_members = materialize(
        join_lookup(
            members, split_regions, ["region"], spread_by=["node"], how="left_anti"
        )
    )
    yield _join_in_tiles(unsplit_members, threshold_pct, task_load)
    yield unsplit_members.filter(
        col("central") & (col("region_load") > task_load)
    ).select(
        "node",
        col("central_node").alias("other"),
        (col("central_copies") - col("set.copies")).alias("links"),
    )
    if not split_regions.isEmpty():
        yield from _join_regions(materialize(child_members), threshold_pct, task_load)


def _split(members: DataFrame, link_distance: float) -> tuple[DataFrame, DataFrame]:
    """Split regions on new pivots where it saves enough work. Return the child members and the split regions."""
    candidates = top_rows(
        members,
        ["region"],
        [xxhash64("region", "node"), "node"],
        PIVOTS_PER_SPLIT,
        "draw",
    )
    candidates = candidates.select("region", "region_load", "set", "draw")

    def select_pivots(region: pa.Table) -> pa.Table:
        return region.take(
            ShingleSets(region["set"].combine_chunks()).far_apart(
                np.argsort(region["draw"]), link_distance
            )
        )

    selected = candidates.groupBy("region").applyInArrow(
        select_pivots, candidates.schema
    )
    pivots = materialize(
        selected.groupBy("region", "region_load").agg(
            collect_list("set").alias("pivots")
        )
    )
    distances = (
        join_lookup(members, pivots.drop("region_load"), ["region"], spread_by=["node"])
        .withColumn("pivot_set", explode("pivots"))
        .withColumns(
            {"pivot": col("pivot_set.node"), "distance": _distance("set", "pivot_set")}
        )
        .withColumn(
            "nearest",
            F.min(_pivot_assignment()).over(Window.partitionBy("region", "node")),
        )
    )
    child_members = materialize(_filter_to_pivot_windows(distances, link_distance))
    child_members = child_members.withColumn(
        "parent", F.slice("region", 1, F.size("region") - 1)
    )
    split_regions = materialize(
        child_members.groupBy("parent", "region")
        .agg(F.sum("load").alias("load"))
        .groupBy(col("parent").alias("region"))
        .agg(F.sum(col("load") ** 2).alias("work"))
        .join(pivots, "region")
        .filter(col("work") <= MAX_SPLIT_FRACTION * col("region_load") ** 2)
        .select("region")
    )
    return (
        join_lookup(
            child_members,
            split_regions.toDF("parent"),
            ["parent"],
            spread_by=["node"],
            how="inner",
        ).drop("parent"),
        split_regions,
    )


def _join_in_tiles(members: DataFrame, threshold_pct: int, task_load: int) -> DataFrame:
    """Self-join each small region in one task and each large region by slice pairs, skipping pairs of central sets."""
    is_large = col("region_load") > task_load
    is_central = is_large & col("central")
    central_load = when(is_large, col("central_load")).otherwise(0)
    num_outer_slices = ceil((col("region_load") - central_load) / task_load)
    num_central_slices = ceil(central_load / task_load)
    slice_id = when(
        is_central, num_outer_slices + hash_bucket(["node"], num_central_slices)
    )
    num_paired_slices = num_outer_slices + when(is_central, 0).otherwise(
        num_central_slices
    )
    tiles = (
        members.filter(num_outer_slices > 0)
        .withColumn(
            "slice", slice_id.otherwise(hash_bucket(["node"], num_outer_slices))
        )
        .select(
            "region",
            "set",
            "radii",
            "homes",
            "slice",
            explode(sequence(lit(0), num_paired_slices - 1)).alias("with"),
        )
        .withColumns(
            {
                "low_slice": least("slice", "with"),
                "high_slice": greatest("slice", "with"),
            }
        )
    )
    return tiles.groupBy("region", "low_slice", "high_slice").applyInArrow(
        lambda tile: join_tile(tile, threshold_pct), "node long, other long, links long"
    )
