"""Exact Jaccard self-join using adaptive prefix filtering (Wang, Li and Feng, SIGMOD 2012).

If two sets use the same ordering and share at least ``o`` shingles, dropping the last ``o - m`` from each leaves
prefixes that still share ``m``. Each set chooses its ``m`` by estimated cost, and a pair is verified only if its prefix
overlap reaches the smaller of the two values.

Sets that are identical, or differ only in shingles unique to them, form an equivalence class and are joined once. When
only connected components are needed, other large near-duplicate clusters also avoid pairwise expansion: sets are first
compared with one pivot per shingle, which connects most of a cluster, and then only with sets in other components.
Long posting lists are joined in growing batches until fully covered, so a high-degree set merges into its neighbours'
component before it has been compared with all of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)

from scoremill.llm.columns import pack_row, row_key, unpack_rows
from scoremill.llm.shingle_sets import SimilaritySettings, shingle_sets
from scoremill.operators.graph import component_roots
from scoremill.operators.joins import join_lookup
from scoremill.scratch import MaterializedSteps, materialize, temporary_steps

# Approximate postings per tile. Each (shingle, set size) posting list is tiled so its join can be spread across tasks.
TILE_POSTINGS = 32
# Factor by which the number of tiles joined per posting list grows on each pass.
TILE_GROWTH = 32
_POSTING = ("node", "size", "n_shared", "matches", "remaining")
_ENDS = ("source", "target")


@dataclass(frozen=True)
class SimilarityGraph:
    """All similarity edges of a corpus, grouped by equivalence class.

    Documents in a class match each other and have the same overlap with every other document.

    ``members`` has one row per input row with its ``n_shingles``, the minimum id of its class (``representative``) and
    the number of other rows it matches (``n_links``). ``pairs`` has one row per pair of matching classes: the smaller
    ``representative``, the ``other`` one, their intersection and union sizes (``n_common`` and ``n_either``) and their
    Jaccard ``similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_components(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle uses its full word
    sequence as its only shingle; a null or empty text has no shingles and matches nothing. Texts may have any length.
    Every row is a document, so duplicate rows match each other. A null id is the minimum only if the component has no
    non-null id. Extra columns are ignored, and empty input yields no rows.
    """
    components = _assign_components(docs, similarity)
    return components.select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("first.doc_id").alias("component_id"),
    )


def build_similarity_graph(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> SimilarityGraph:
    """Build the full graph behind :func:`jaccard_components`, with the same handling of text, nulls and duplicates.

    Exact duplicates add no pairs, but a cluster of distinct near-duplicates produces one pair per edge. Each null or
    empty text is its own class. Classes stay separate even if null or duplicate ids give them the same representative.
    """
    with temporary_steps(docs.sparkSession) as steps:
        rows, sets = _materialise_shingle_sets(steps, docs, similarity)
        class_sizes = rows.groupBy("digest").agg(
            F.min("key.doc_id").alias("id"), F.count("*").alias("n_members")
        )
        classes = steps.store(class_sizes.join(sets.select("digest", "node"), "digest"))
        links = _find_all_edges(steps, sets, similarity.percent)
        for endpoint in _ENDS:
            endpoint_classes = classes.select(
                col("node").alias(endpoint),
                struct("id", "n_members").alias(f"{endpoint}_class"),
            )
            links = links.join(endpoint_classes, endpoint)
        links = steps.store(links)
        return SimilarityGraph(
            materialize(_build_members(rows, classes, links)),
            materialize(_build_pairs(links)),
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row with the minimum id from each component of :func:`jaccard_components`, preserving all columns."""
    representatives = (
        _assign_components(docs, similarity)
        .filter(col("key") == col("first"))
        .select("key", "size")
        .distinct()
    )
    rows = docs.select(row_key("text"), pack_row()).join(representatives, "key")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return unpack_rows(
        rows.withColumn("repeat", row_number).filter(
            (col("repeat") == 1) | (col("size") == 0)
        )
    )


def _materialise_shingle_sets(
    steps: MaterializedSteps, docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame]:
    """Materialise every row's shingle set, and one set per matchable class with a unique ``node`` id."""
    with temporary_steps(docs.sparkSession) as shingle_steps:
        rows = steps.store(shingle_sets(shingle_steps, docs, similarity), bulky=True)
    distinct_sets = rows.dropna(subset="digest").drop("key").dropDuplicates(["digest"])
    return rows, steps.store(
        distinct_sets.withColumn("node", monotonically_increasing_id()), bulky=True
    )


def _find_all_edges(
    steps: MaterializedSteps, sets: DataFrame, percent: int
) -> DataFrame:
    """Find all edges by treating each set as a singleton component, so that no pair is skipped."""
    singleton_postings = steps.store(
        _build_prefix_postings(sets, percent)
        .drop("typical")
        .withColumn("component", col("node"))
    )
    postings = steps.store(_find_cross_component_postings(singleton_postings))
    probes, probe_metrics = steps.store_measured(
        _build_probes(postings, percent), tiles=F.max("tiles")
    )
    posting_pairs = _join_across_components(
        probes, postings, probe_metrics["tiles"] or 1
    )
    return _verify_candidates(
        steps.store(_candidates(posting_pairs, percent)), sets, percent
    )


def _build_members(rows: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    neighbour_counts = (
        classes.select("node", (col("n_members") - 1).alias("n_links"))
        .union(links.select("source", "target_class.n_members"))
        .union(links.select("target", "source_class.n_members"))
    )
    degrees = classes.join(
        neighbour_counts.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    class_lookup = degrees.select(
        "digest", col("id").alias("representative"), "n_links"
    )
    doc_digests = rows.select("key.doc_id", col("size").alias("n_shingles"), "digest")
    matched = join_lookup(doc_digests, class_lookup, ["digest"])
    singletons = doc_digests.filter(isnull("digest")).withColumns(
        {"representative": col("doc_id"), "n_links": lit(0)}
    )
    return matched.unionByName(singletons).drop("digest")


def _build_pairs(links: DataFrame) -> DataFrame:
    ids = array_sort(array("source_class.id", "target_class.id"))
    similarity = (col("n_common") / col("n_either")).alias("similarity")
    return links.select(
        ids[0].alias("representative"),
        ids[1].alias("other"),
        "n_common",
        "n_either",
        similarity,
    )


def _assign_components(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return each row's ``key`` and ``size``, with its component's representative key as ``first``."""
    with temporary_steps(docs.sparkSession) as steps:
        rows, sets = _materialise_shingle_sets(steps, docs, similarity)
        components = _with_component(
            sets.select("digest", "node"), _roots(steps, sets, similarity.percent)
        )

        members = join_lookup(
            rows.select("key", "size", "digest"), components, ["digest"]
        )
        min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
        matched = join_lookup(
            members, members.groupBy("component").agg(min_key), ["component"]
        )
        singletons = rows.filter(isnull("digest")).withColumn("first", col("key"))
        return materialize(
            matched.select("key", "size", "first").unionByName(
                singletons.select("key", "size", "first")
            )
        )


def _roots(steps: MaterializedSteps, sets: DataFrame, percent: int) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a node with a smaller id."""
    postings = steps.store(_with_pivots(_build_prefix_postings(sets, percent)))
    pivot_pairs = postings.select(
        struct(*_POSTING).alias("one"), col("leader").alias("other")
    )
    roots = component_roots(
        _verify_candidates(
            steps.store(_candidates(pivot_pairs, percent)), sets, percent
        ).select(*_ENDS)
    )

    for iteration in count():
        postings = steps.store(
            _find_cross_component_postings(
                _with_component(postings.select("shingle", *_POSTING), roots)
            )
        )
        probes, probe_metrics = steps.store_measured(
            _build_probes(postings, percent), tiles=F.max("tiles")
        )
        candidates = steps.store(
            _candidates(
                _join_across_components(probes, postings, TILE_GROWTH**iteration),
                percent,
            )
        )
        new_edges, edge_metrics = steps.store_measured(
            _verify_candidates(candidates, sets, percent).select(*_ENDS),
            links=F.count("*"),
        )
        if edge_metrics["links"]:
            roots = component_roots(new_edges.union(roots))
        if (probe_metrics["tiles"] or 0) <= TILE_GROWTH**iteration:
            return roots


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        rows.join(roots, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def _ceil_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend + divisor - 1, lit(divisor))


def _min_overlap(size: Column, other_size: Column, percent: int) -> Column:
    return _ceil_div((size + other_size) * percent, 100 + percent)


def _build_prefix_postings(sets: DataFrame, percent: int) -> DataFrame:
    """Emit a posting per shared ``shingle`` in a set's longest required prefix; ``remaining`` counts those after it."""
    prefix_length = (
        F.size("shared") - _ceil_div(col("size") * percent, 100) + col("matches")
    )
    prefixes = sets.withColumn("n_shared", F.size("shared")).select(
        "node",
        "size",
        "n_shared",
        "matches",
        "typical",
        posexplode(F.slice("shared", 1, prefix_length.cast("int"))),
    )
    remaining = col("n_shared") - col("pos") - 1
    return prefixes.withColumn("remaining", remaining).select(
        col("col").alias("shingle"), "typical", *_POSTING
    )


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Keep shingles with multiple postings and add each one's pivot, its most typical set's posting, as ``leader``."""
    pivot = F.max(struct("typical", struct(*_POSTING).alias("posting")))["posting"]
    shingle_stats = postings.groupBy("shingle").agg(
        pivot.alias("leader"), F.count("*").alias("n_postings")
    )
    return join_lookup(
        postings.drop("typical"),
        shingle_stats.filter(col("n_postings") > 1).drop("n_postings"),
        ["shingle"],
    )


def _find_cross_component_postings(postings: DataFrame) -> DataFrame:
    """Return postings of shingles that span components; ``outsider`` flags those outside the shingle's largest one."""
    component_counts = postings.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max(struct("count", "component"))["component"].alias("largest"),
        F.count("*").alias("n_components"),
    )
    cross_component = join_lookup(
        postings, shingle_stats.filter(col("n_components") > 1), ["shingle"]
    )
    return cross_component.select(
        *postings.columns, (col("component") != col("largest")).alias("outsider")
    )


def _posting_with_component() -> Column:
    return struct(*_POSTING, "component", "outsider")


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    """Group postings by shingle and set size, computing each list's maximum overlap bound and tile count."""
    return postings.groupBy("shingle", col("size").alias("list_size")).agg(
        F.max(_overlap_upper_bound(_posting_with_component(), col("matches"))).alias(
            "list_reach"
        ),
        _ceil_div(F.count("*"), TILE_POSTINGS).alias("tiles"),
    )


def _build_probes(postings: DataFrame, percent: int) -> DataFrame:
    """Pair each ``outsider`` posting (``one``) with its shingle's posting lists that can pass the prefix filter.

    This avoids pairing sets that share only a common template.
    """
    min_overlap = _min_overlap(col("size"), col("list_size"), percent)
    probes = join_lookup(
        postings.filter("outsider"), _build_posting_lists(postings), ["shingle"]
    )
    viable_probes = probes.filter(
        min_overlap
        <= least(
            _overlap_upper_bound(_posting_with_component(), col("matches")),
            "list_reach",
        )
    )
    return viable_probes.select(
        "shingle", "list_size", "tiles", _posting_with_component().alias("one")
    )


def _join_across_components(
    visits: DataFrame, postings: DataFrame, tiles: int
) -> DataFrame:
    """Join each probe to every ``other`` posting from a different component in its list's first ``tiles`` tiles."""
    # Hash by node so a set has the same relative position in every list and a pair's matches occur in the same pass.
    position = pmod(xxhash64("node"), lit(2**32)) / 2**32
    with_list_stats = join_lookup(
        postings.withColumn("list_size", col("size")),
        _build_posting_lists(postings),
        ["shingle", "list_size"],
    )
    tiled_postings = with_list_stats.withColumns(
        {"tile": floor(position * col("tiles")), "other": _posting_with_component()}
    )
    tiled_probes = visits.withColumn(
        "tile", explode(sequence(lit(0), least("tiles", lit(tiles)) - 1))
    )
    posting_pairs = tiled_probes.join(
        tiled_postings.select("shingle", "list_size", "tile", "other"),
        ["shingle", "list_size", "tile"],
    )
    return posting_pairs.filter(
        ~col("other.outsider") | (col("one.component") < col("other.component"))
    )


def _overlap_upper_bound(posting: Column, matches: Column) -> Column:
    """Return the largest required overlap that the set can reach and that keeps the posting in its prefix."""
    return least(posting["remaining"] + matches, posting["n_shared"])


def _candidates(met: DataFrame, percent: int) -> DataFrame:
    """Return the set pairs with enough matching postings (``one``, ``other``) within their required prefixes."""
    left, right = col("one"), col("other")
    matches = least(left["matches"], right["matches"])
    min_overlap = _min_overlap(left["size"], right["size"], percent)
    in_prefixes = min_overlap <= least(
        _overlap_upper_bound(left, matches), _overlap_upper_bound(right, matches)
    )
    pairs = met.filter(in_prefixes & (left["node"] != right["node"])).groupBy(
        greatest(left["node"], right["node"]).alias("source"),
        least(left["node"], right["node"]).alias("target"),
        matches.alias("matches"),
    )
    return (
        pairs.count().filter(col("count") >= col("matches")).select("source", "target")
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return the candidates whose full sets meet the Jaccard threshold, with their intersection and union sizes."""
    for endpoint in _ENDS:
        endpoint_sets = sets.select(
            col("node").alias(endpoint),
            struct("size", "shared").alias(f"{endpoint}_set"),
        )
        candidates = candidates.join(endpoint_sets, endpoint)
    overlap = F.size(array_intersect("source_set.shared", "target_set.shared"))
    source_size = col("source_set.size")
    target_size = col("target_set.size")
    edges = candidates.filter(
        overlap >= _min_overlap(source_size, target_size, percent)
    )
    return edges.select(
        *_ENDS,
        overlap.alias("n_common"),
        (source_size + target_size - overlap).alias("n_either"),
    )
