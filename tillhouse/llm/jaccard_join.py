"""Find all near duplicates with an exact self-join on the Jaccard similarity of word shingles.

1. Compute each shingle's document frequency and use each document's rarest shingles as its prefix.
   Most prefixes contain only shingles unique to one document, and those documents are pruned.
2. Deduplicate documents with identical shingle sets.
3. Assign each prefix shingle a *leader*, the smallest set id containing it, and send each set to
   the leaders of its prefix. Similar sets share most leaders, so a set is replicated only a few
   times rather than once per shingle.
4. Join each leader's sets with `set_skipping`, in tiles of bounded size. A pair belongs to the
   leader of its first shared shingle, so it is found exactly once.
5. Each tile returns link counts and a spanning forest instead of the pairs. The forests are merged
   into connected components.

Counting every link requires all of a leader's tiles, which is quadratic in its number of sets.
Computing only the components takes fewer. A skewed (*crowded*) leader first joins only adjacent
partitions, which connects a cluster of near duplicates. More links within its largest component
cannot change the result, so only the sets outside that component are then joined with all others.
"""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs
from tillhouse.llm import arrays
from tillhouse.llm.documents import ROW_KEY, select_with_row_key
from tillhouse.llm.set_skipping import (
    OverlapCache,
    Prefixes,
    compute_prefix_lengths,
    find_similar_sets,
)
from tillhouse.llm.shards import SHARD_BYTES, Shards, lookup_grades
from tillhouse.llm.texts import LOWER_CASE, Texts, Words
from tillhouse.operators.grouping import connected_components
from tillhouse.operators.joins import join_dimension
from tillhouse.scratch import released_shuffles, materialize

# Approximate maximum number of shingles on each side of a tile.
TILE_SHINGLES = 2**19
# Tiles shrink by up to this factor when there is too little work to fill all shuffle partitions.
MAX_SHRINKAGE = 8
# Fixed per-set overhead, in shingles. This also bounds the number of sets in a tile.
SET_SHINGLES = 384
# A leader whose sets need more partitions than this is treated as skewed.
CROWDED_PARTS = 8

_SIGNATURE_SCHEMA = f"""doc_id bigint, {ROW_KEY[0]} bigint, {ROW_KEY[1]} bigint, n_shingles bigint,
    digest_a bigint, digest_b bigint, prefix array<bigint>, text string"""
_DIGEST_COLUMNS = ["digest_a", "digest_b"]
_LINKS_SCHEMA = "set_id bigint, root_id bigint, n_links bigint"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard threshold and group them into components.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component, including its own) and `n_links` (the number of other rows it is linked to). If
    `count_links` is false, `n_links` is omitted. The components are the same, but the cost for a
    densely linked cluster is linear in its size rather than quadratic.

    Words are split on ASCII whitespace and compared with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle. Null or blank texts have no shingles or links.
    The threshold is inclusive. Repeated rows count as duplicates of each other. Rows with null ids
    are linked normally but never supply a component id. Other columns are ignored, and empty input
    gives an empty result. `shard_bytes` and `tile_shingles` affect partitioning, never the result.
    """
    singletons, grouped = _similarity_join(
        docs, shingle_words, threshold, shard_bytes, tile_shingles, count_links
    )
    result = grouped.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).unionByName(
        singletons.selectExpr(
            "doc_id", "n_shingles", "doc_id AS component_id", "0L AS n_links"
        )
    )
    return result if count_links else result.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row, with all its columns, from each `find_near_duplicate_groups` group.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text.
    """
    _, grouped = _similarity_join(docs, shingle_words, threshold, count_links=False)
    key_sql = f"struct({', '.join(ROW_KEY)})"
    duplicates = (
        grouped.filter("n_links > 0").groupBy("group", "doc_id", *ROW_KEY).count()
    )
    representatives = duplicates.groupBy("group").agg(
        *named_exprs(
            chosen=f"min_by({key_sql}, struct(doc_id IS NULL, doc_id, {key_sql}))"
        )
    )
    duplicate_keys = materialize(
        join_dimension(duplicates, representatives, "group", "inner")
        .selectExpr(*ROW_KEY, "count", f"chosen = {key_sql} AS stays")
        .filter("count > 1 OR NOT stays")
    )
    keyed_docs = select_with_row_key(docs, F.struct("*").alias("doc"))
    deduplicated = keyed_docs.join(duplicate_keys, ROW_KEY, "left_anti")
    if not (retained_keys := duplicate_keys.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(retained_keys, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY)
        )
    return deduplicated.select("doc.*")


def _similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    shard_bytes: int = SHARD_BYTES,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows pruned by prefix filtering, and the remaining rows with their groups.

    If `count_links` is false, `n_links` only indicates whether a row has any links.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    ratio = Fraction(threshold).limit_denominator(10**6)
    shards = Shards(docs, shard_bytes)
    frequency_grades = shards.key_grades(
        lambda rows: _build_shingle_sets(rows, shingle_words)[0]
    )

    def compute_shard_signatures(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _compute_signatures(rows, replies, shingle_words, ratio)

    with released_shuffles(docs.sparkSession):
        signatures = materialize(
            shards.visit(frequency_grades, compute_shard_signatures, _SIGNATURE_SCHEMA)
        )
    singletons = signatures.filter("digest_a IS NULL")
    candidates = signatures.filter("digest_a IS NOT NULL")
    sets = materialize(
        candidates.groupBy(*_DIGEST_COLUMNS)
        .agg(
            *named_exprs(
                least_id="min(doc_id)",
                copies="count(*)",
                n_shingles="first(n_shingles)",
            ),
            *named_exprs(prefix="first(prefix)", text="first(text)"),
        )
        .selectExpr("monotonically_increasing_id() AS set_id", "*")
    )

    def find_links(assignments: DataFrame) -> DataFrame:
        tiles = _tiles(assignments, sets).groupBy("leader", "row", "column")
        tile_links = tiles.applyInArrow(
            lambda tile: _join_tile(tile, shingle_words, ratio), _LINKS_SCHEMA
        )
        with released_shuffles(docs.sparkSession):
            return materialize(tile_links)

    leaders = _LeaderPartitions(sets, tile_shingles)
    links = find_links(
        leaders.all_seats() if count_links else leaders.neighbouring_seats()
    )
    groups = _groups(links)
    if not count_links and leaders.any_crowded():
        groups = materialize(groups)
        if not (
            remaining_links := find_links(leaders.remaining_seats(groups))
        ).isEmpty():
            links = links.union(remaining_links)
            groups = _groups(links)
    components = _assign_components(sets, links, groups)
    return singletons, join_dimension(
        candidates.drop("prefix", "text"), components, _DIGEST_COLUMNS
    )


def _build_shingle_sets(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return arrays.distinct_per_list(
        *Words(Texts(rows["text"]), LOWER_CASE).shingles(width)
    )


def _compute_signatures(
    rows: pa.Table, replies: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    """Return each document's shingle count, plus the set digest, prefix and text for candidates."""
    shingles, offsets = _build_shingle_sets(rows, width)
    frequency_grades = lookup_grades(shingles, replies)
    sizes = np.diff(offsets)
    n_unique = arrays.segment_sums(frequency_grades == 0, offsets)
    prefix_ends = compute_prefix_lengths(sizes, threshold)
    is_singleton = n_unique >= prefix_ends
    digests = np.zeros((len(rows), 2), np.int64)
    prefixes = [None] * len(rows)
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        if not is_singleton[row]:
            doc_shingles = shingles[start:end].view(np.int64)
            digests[row] = np.frombuffer(
                blake2b(doc_shingles, digest_size=16).digest(), np.int64
            )
            rarest_first = np.argsort(frequency_grades[start:end], kind="stable")
            prefixes[row] = doc_shingles[rarest_first[n_unique[row] : prefix_ends[row]]]
    return pa.table(
        {
            **{name: rows[name] for name in ("doc_id", *ROW_KEY)},
            "n_shingles": sizes,
            "digest_a": pa.array(digests[:, 0], mask=is_singleton),
            "digest_b": pa.array(digests[:, 1], mask=is_singleton),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "text": pc.if_else(is_singleton, None, rows["text"]),
        }
    )


class _LeaderPartitions:
    """Hash-partitions each leader's sets according to their total size.

    An assignment (*seat*) places a set under one leader. It holds the prefix entries `owned` by
    that leader, the set's partition (`part`) and the range of partitions to join with (`others`).
    """

    def __init__(self, sets: DataFrame, tile_shingles: int):
        weight_sql = f"n_shingles + {SET_SHINGLES} AS weight"
        prefix_entries = sets.selectExpr(
            "set_id", weight_sql, "posexplode(prefix) AS (entry, shingle)"
        )
        leaders = (
            prefix_entries.groupBy("shingle")
            .agg(*named_exprs(leader="min(set_id)", holders="count(*)"))
            .filter("holders > 1")
            .drop("holders")
        )
        self._members = materialize(
            join_dimension(prefix_entries, leaders, "shingle", "inner")
            .groupBy("leader", "set_id", "weight")
            .agg(*named_exprs(owned="collect_list(entry)"))
        )
        (total_weight,) = self._members.selectExpr("coalesce(sum(weight), 0)").first()
        weight_per_partition = total_weight / int(
            sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._side = min(
            tile_shingles, max(weight_per_partition, tile_shingles / MAX_SHRINKAGE)
        )
        partition_counts = self._members.groupBy("leader").agg(
            *named_exprs(parts=self._parts_for("true"))
        )
        self._split = partition_counts.filter("parts > 1")
        self._crowded = partition_counts.filter(f"parts > {CROWDED_PARTS}").select(
            "leader"
        )

    def _parts_for(self, condition: str) -> str:
        """Build SQL for the number of partitions needed by a leader's sets matching `condition`."""
        num_partitions_sql = f"ceil(sum(if({condition}, weight, 0)) / {self._side}D)"
        return f"least(count_if({condition}), {num_partitions_sql})"

    def _seats(self, range_sql: str) -> DataFrame:
        return (
            join_dimension(self._members, self._split, "leader")
            .fillna({"parts": 1})
            .selectExpr("*", "pmod(xxhash64(set_id), parts) AS part")
            .selectExpr("leader", "set_id", "owned", "part", f"{range_sql} AS others")
        )

    def any_crowded(self) -> bool:
        """Return whether any leader is skewed, so `neighbouring_seats` skips partition pairs."""
        return not self._crowded.isEmpty()

    def all_seats(self) -> DataFrame:
        """Return assignments that join every pair of a leader's partitions."""
        return self._seats(_partition_range_sql("0L", "parts - 1"))

    def neighbouring_seats(self) -> DataFrame:
        """Like `all_seats`, but limit skewed leaders to the same or adjacent partitions."""
        max_distance = f"if(parts > {CROWDED_PARTS}, 1, parts)"
        first = f"greatest(part - {max_distance}, 0)"
        last = f"least(part + {max_distance}, parts - 1)"
        return self._seats(_partition_range_sql(first, last))

    def remaining_seats(self, groups: DataFrame) -> DataFrame:
        """Return assignments for a skewed leader's pairs, except those within its largest group.

        Groups are compared by total weight. Sets outside the largest (`outsider`) are assigned to
        the first partitions.
        """
        members = materialize(
            join_dimension(self._members, self._crowded, "leader", "left_semi")
            .join(groups, "set_id", "left")
            .withColumn("group", F.coalesce("group", "set_id"))
        )
        largest_groups = (
            members.groupBy("leader", "group")
            .agg(*named_exprs(weight="sum(weight)"))
            .groupBy("leader")
            .agg(*named_exprs(heaviest="max_by(group, struct(weight, group))"))
        )
        flagged_members = materialize(
            join_dimension(members, largest_groups, "leader", "inner").selectExpr(
                "leader", "set_id", "owned", "weight", "group != heaviest AS outsider"
            )
        )
        count_exprs = named_exprs(
            outside=self._parts_for("outsider"), inside=self._parts_for("NOT outsider")
        )
        partition_counts = (
            flagged_members.groupBy("leader").agg(*count_exprs).filter("outside > 0")
        )
        hash_sql = "xxhash64(set_id)"
        return join_dimension(
            flagged_members, partition_counts, "leader", "inner"
        ).selectExpr(
            "leader",
            "set_id",
            "owned",
            f"if(outsider, pmod({hash_sql}, outside), outside + pmod({hash_sql}, inside)) AS part",
            f"{_partition_range_sql('0L', 'outside + if(outsider, inside, 0) - 1')} AS others",
        )


def _partition_range_sql(first: str, last: str) -> str:
    return f"named_struct('first', {first}, 'last', {last})"


def _tiles(assignments: DataFrame, sets: DataFrame) -> DataFrame:
    """Replicate each assigned set to its tiles. Tile (`row`, `column`) joins two partitions."""
    return (
        assignments.join(sets.select("set_id", "copies", "prefix", "text"), "set_id")
        .selectExpr("*", "explode(sequence(others.first, others.last)) AS other")
        .selectExpr("*", "least(part, other) AS row", "greatest(part, other) AS column")
        .drop("others", "other")
    )


def _join_tile(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return the link count and local component root of each set that has links in the tile."""
    tile = tile.sort_by("set_id")
    shingles, offsets = _build_shingle_sets(tile, width)
    prefixes = Prefixes(
        *arrays.flatten_lists(tile["prefix"]), np.diff(offsets), threshold
    )
    entries, entry_offsets = arrays.flatten_lists(tile["owned"])
    is_owned = np.zeros(len(prefixes.tokens), bool)
    is_owned[prefixes.bounds[arrays.parent_indices(entry_offsets)] + entries] = True
    is_probe, is_indexed = (
        pc.equal(tile["part"], tile[side]).to_numpy() for side in ("row", "column")
    )

    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    overlap_cache = OverlapCache(shingles, offsets)
    for set_index, matches in find_similar_sets(
        overlap_cache, prefixes, is_owned, is_probe, is_indexed
    ):
        n_links[set_index] += copies[matches].sum()
        n_links[matches] += copies[set_index]
        merge_mask = np.zeros(len(tile), bool)
        merge_mask[roots[matches]] = merge_mask[roots[set_index]] = True
        roots[merge_mask[roots]] = merge_mask.argmax()
    links = pa.table({"set_id": set_ids, "root_id": set_ids[roots], "n_links": n_links})
    return links.filter(n_links > 0)


def _groups(links: DataFrame) -> DataFrame:
    """Return the connected component (`group`) of each `set_id` that has a link."""
    # A set has one root per tile. Connecting those roots to the smallest leaves about one edge per
    # set, since sets in the same cluster share their roots.
    forest = (
        links.groupBy("set_id")
        .agg(*named_exprs(roots="collect_set(root_id)"))
        .selectExpr(
            "explode(array_append(roots, set_id)) AS a", "array_min(roots) AS b"
        )
        .filter("a != b")
    )
    return connected_components(forest.distinct()).selectExpr("node AS set_id", "group")


def _assign_components(
    sets: DataFrame, links: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return each set's digest with its `group`, `component_id` and per-document `n_links`."""
    link_counts = links.groupBy("set_id").agg(*named_exprs(n_links="sum(n_links)"))
    grouped_sets = materialize(
        sets.select("set_id", *_DIGEST_COLUMNS, "least_id", "copies")
        .join(groups, "set_id", "left")
        .join(link_counts, "set_id", "left")
        .select(
            *_DIGEST_COLUMNS,
            "least_id",
            *named_exprs(
                group="coalesce(group, set_id)",
                n_links="coalesce(n_links, 0) + copies - 1",
            ),
        )
    )
    component_ids = grouped_sets.groupBy("group").agg(
        *named_exprs(component_id="min(least_id)")
    )
    return join_dimension(grouped_sets, component_ids, "group", "inner").drop(
        "least_id"
    )
