"""Item co-occurrence operators that avoid quadratic pair expansion of very large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import FINGERPRINT_COLUMNS, fingerprint
from tillhouse.functions.sql import named_exprs, quoted
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.rows import union_all
from tillhouse.scratch import materialize

# Only baskets up to this size are always expanded into pairs, which bounds the cost per item.
SMALL_BASKET_SIZE = 256
# In `build_basket_graph`, items in baskets up to this size are connected by direct edges.
MAX_LINKED_BASKET_SIZE = 8
# Weight multiplier for a direct edge seen in only one basket, since it may be noise.
SINGLE_LINK_WEIGHT = 0.5


def build_memberships(df: DataFrame, basket: str, item: str) -> DataFrame:
    """Return one row per basket and distinct `item`, with a compact `basket` id and its `size`."""
    memberships = materialize(
        df.filter(f"{quoted(basket)} IS NOT NULL AND {quoted(item)} IS NOT NULL")
        .select(*fingerprint(basket), *named_exprs(item=quoted(item)))
        .distinct()
        .withColumn("number", F.monotonically_increasing_id())
    )
    baskets = memberships.groupBy(*FINGERPRINT_COLUMNS).agg(
        *named_exprs(basket="min(number)", size="count(*)")
    )
    return materialize(
        join_dimension(memberships, baskets, FINGERPRINT_COLUMNS, "inner").select(
            "basket", "item", "size"
        )
    )


def _extend_itemsets(
    occurrences: DataFrame, min_baskets: int, size_threshold: int | None
) -> DataFrame:
    """Return occurrences of itemsets one item larger, including all those of the frequent ones.

    An itemset is `prefix` plus `item`. It is extended by a greater `partner` with the same prefix
    and basket.

    A frequent extension cannot occur only in its parent itemset's `min_baskets - 1` largest baskets.
    Any of those above `size_threshold` are therefore skipped during candidate generation and only
    checked for candidates from other baskets. Support counts stay exact, and the cost of a very
    large basket stays linear.
    """
    join_keys = ["basket", "prefix"]
    partners = occurrences.selectExpr(*join_keys, "item AS partner")
    if size_threshold is None:
        extended = occurrences.join(partners, join_keys).filter("item < partner")
    else:
        size_rank = (
            "row_number() OVER (PARTITION BY prefix, item ORDER BY size DESC, basket)"
        )
        skipped = materialize(
            occurrences.filter(f"size > {size_threshold}")
            .withColumn("place", F.expr(size_rank))
            .filter(f"place < {min_baskets}")
            .drop("place")
        )
        expandable = occurrences.join(skipped, [*join_keys, "item"], "left_anti")
        generated = materialize(
            join_dimension(expandable, partners, join_keys, "inner").filter(
                "item < partner"
            )
        )
        candidates = generated.select("prefix", "item", "partner").distinct()
        verified = join_dimension(
            candidates, skipped, ["prefix", "item"], "inner"
        ).join(partners, [*join_keys, "partner"], "left_semi")
        extended = union_all(generated, verified)
    return extended.selectExpr(
        "basket", "size", "prefix || array(item) AS prefix", "partner AS item"
    )


def find_frequent_itemsets(
    memberships: DataFrame,
    min_baskets: int,
    max_size: int | None = None,
    small_basket: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Each row has the `items` in ascending order and their support count, `baskets`. The search is
    level-wise: only occurrences of frequent itemsets are extended to the next size.
    """
    itemset_key = ["prefix", "item"]

    def count_frequent(df: DataFrame) -> DataFrame:
        counts = df.groupBy(*itemset_key).agg(*named_exprs(baskets="count(*)"))
        return materialize(counts.filter(f"baskets >= {min_baskets}"))

    occurrences = memberships.filter("size > 1").selectExpr(
        "*", "slice(array(item), 1, 0) AS prefix"
    )
    (max_group_size,) = memberships.selectExpr("max(size)").first()
    levels = []
    while True:
        size_threshold = small_basket if (max_group_size or 0) > small_basket else None
        extended = _extend_itemsets(occurrences, min_baskets, size_threshold)
        levels.append(count_frequent(extended))
        if len(levels) + 1 == max_size:
            break
        occurrences = materialize(
            join_dimension(extended, levels[-1], itemset_key, "left_semi")
        )
        (max_group_size,) = (
            occurrences.groupBy("basket", "prefix")
            .count()
            .selectExpr("max(count)")
            .first()
        )
        if (max_group_size or 0) < 2:
            break
    return union_all(*levels).selectExpr("prefix || array(item) AS items", "baskets")


def build_basket_graph(memberships: DataFrame) -> DataFrame:
    """Build a sparse weighted edge list that connects the items of each basket.

    Each item distributes a weight of 1 across the other items in its basket. Small baskets become
    cliques, and larger ones become stars around a node for the basket itself. Nodes are structs of
    `is_basket` and `id`.
    """

    def build_node_expr(column: str, is_basket: bool = False) -> str:
        return f"named_struct('is_basket', {is_basket}, 'id', bigint({column}))"

    clique_edges = (
        memberships.filter(f"size BETWEEN 2 AND {MAX_LINKED_BASKET_SIZE}")
        .groupBy("basket", "size")
        .agg(*named_exprs(items="sort_array(collect_list(item))"))
        .selectExpr("*", "posexplode(items) AS (place, item)")
        .selectExpr(
            "size", "item", "explode(slice(items, place + 2, int(size))) AS partner"
        )
        .groupBy("item", "partner")
        .agg(
            *named_exprs(
                weight=f"sum(1 / (size - 1)) * if(count(*) = 1, {SINGLE_LINK_WEIGHT}D, 1)"
            )
        )
        .select(
            *named_exprs(a=build_node_expr("item"), b=build_node_expr("partner")),
            "weight",
        )
    )
    star_members = memberships.filter(f"size > {MAX_LINKED_BASKET_SIZE}")
    return clique_edges.union(
        star_members.select(
            *named_exprs(
                a=build_node_expr("item"),
                b=build_node_expr("basket", True),
                weight="1D",
            )
        )
    )


def count_partners(
    memberships: DataFrame, small_basket: int = SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the exact count of distinct co-occurring items (`partners`) for each item with any.

    Large baskets are never expanded into pairs. Each is encoded as a bucketed bitmap of item
    indices. Items in the same set of large baskets share a signature (`circle`), and their partners
    in those baskets are counted from the union of the bitmaps.
    """
    large_baskets = memberships.filter(f"size > {small_basket}").drop("size")
    small_baskets = memberships.filter(f"size BETWEEN 2 AND {small_basket}").drop(
        "size"
    )
    set_hash = (
        "struct(bit_xor(xxhash64(1, basket)) AS a, bit_xor(xxhash64(2, basket)) AS b)"
    )
    # Give items in the same basket nearby indices so that they span few bitmap buckets.
    signatures = materialize(
        large_baskets.groupBy("item")
        .agg(*named_exprs(circle=set_hash, baskets="count(*)", home="min(basket)"))
        .orderBy("home", "item")
        .withColumn("number", F.monotonically_increasing_id() + 1)
    )
    indexed = join_dimension(large_baskets, signatures, "item", "inner")
    bitmaps = indexed.groupBy(
        "basket", *named_exprs(bucket="bitmap_bucket_number(number)")
    ).agg(*named_exprs(bits="bitmap_construct_agg(bitmap_bit_position(number))"))
    partners_by_signature = (
        join_dimension(
            materialize(indexed.select("circle", "basket").distinct()),
            materialize(bitmaps),
            "basket",
        )
        .groupBy("circle", "bucket")
        .agg(*named_exprs(reached="bitmap_count(bitmap_or_agg(bits))"))
        .groupBy("circle")
        .agg(*named_exprs(partners="sum(reached) - 1"))
    )
    pairs = small_baskets.join(
        small_baskets.withColumnRenamed("item", "partner"), "basket"
    ).filter("item < partner")
    small_only_pairs = _exclude_large_basket_pairs(
        materialize(pairs.drop("basket").distinct()), large_baskets, signatures
    )
    return (
        union_all(
            join_dimension(signatures, partners_by_signature, "circle", "inner").select(
                "item", "partners"
            ),
            small_only_pairs.selectExpr(
                "explode(array(item, partner)) AS item", "1L AS partners"
            ),
        )
        .groupBy("item")
        .agg(*named_exprs(partners="sum(partners)"))
    )


def _exclude_large_basket_pairs(
    pairs: DataFrame, large_baskets: DataFrame, signatures: DataFrame
) -> DataFrame:
    """Drop pairs that share a large basket, checking only the baskets of the less frequent item."""
    with_counts, sample = pairs, sample_keys(pairs)
    for side in ("item", "partner"):
        counts = signatures.selectExpr(f"item AS {side}", f"baskets AS {side}_baskets")
        with_counts = join_dimension(with_counts, counts, side, "inner", sample)
    is_rarer = "item_baskets <= partner_baskets"
    lookup_keys = named_exprs(
        rarer=f"if({is_rarer}, item, partner)", other=f"if({is_rarer}, partner, item)"
    )
    candidates = materialize(with_counts.select("item", "partner", *lookup_keys))
    large_basket_pairs = join_dimension(
        candidates, large_baskets.withColumnRenamed("item", "rarer"), "rarer", "inner"
    ).join(
        large_baskets.withColumnRenamed("item", "other"),
        ["basket", "other"],
        "left_semi",
    )
    return pairs.join(large_basket_pairs, ["item", "partner"], "left_anti")
