"""Detect documents that contain benchmark items.

A short item has very low Jaccard similarity with a long document that contains it, so this module
uses containment instead: the fraction of the item's word shingles that appear in the document.

1. Partition items by size, in powers of two, and sketch each with its k smallest shingle hashes
   (bottom-k MinHash). The fraction of a sketch found in a document estimates containment.
2. Set each partition's k above the number of shingles its largest item is allowed to miss. Any
   document containing an item then matches enough sketch hashes, so there are no false negatives.
3. Partition documents by size too. Sketch each with its hashes up to the maximum hash of the item
   partitions that could fit in it, then join the sketches.
4. Verify the candidate pairs against the actual shingles.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tillhouse.functions.sql import named_exprs
from tillhouse.llm.documents import ROW_KEY, select_with_row_key, join_results
from tillhouse.operators.joins import sample_keys, join_dimension
from tillhouse.operators.rows import explode_items
from tillhouse.scratch import materialize

# Hashes added to the minimum sketch size so that one common phrase does not produce a candidate.
EXTRA_SKETCH_HASHES = 2

_WORDS_SQL = (
    r"array_remove(split(lower(coalesce(text, '')), '[^\\p{L}\\p{M}\\p{N}]+'), '')"
)
_SHINGLE_TEXT_SQL = "concat_ws(' ', {})"
_PARTITION_SQL = "int(ceil(log2({})))"


def _shingles_sql(width: int, template: str) -> str:
    positions_sql = f"if(size(words) = 0, array(), sequence(1, greatest(size(words) - {width - 1}, 1)))"
    shingle_sql = template.format(f"slice(words, place, {width})")
    return f"transform({positions_sql}, place -> {shingle_sql})"


def _with_shingles(
    df: DataFrame, widths: Sequence[int], template: str = _SHINGLE_TEXT_SQL
) -> DataFrame:
    """Replace `text` with a `shingles` array of all widths, applying the SQL template to each."""
    shingles_sql = " || ".join(_shingles_sql(width, template) for width in widths)
    return df.selectExpr("* EXCEPT (text)", f"{_WORDS_SQL} AS words").selectExpr(
        "* EXCEPT (words)", f"{shingles_sql} AS shingles"
    )


def _build_item_shingles(
    items: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return each distinct item's shingles, shingle count and minimum overlap for a match."""
    min_overlap_sql = (
        f"div(size(shingles) * {threshold.numerator}L - 1, {threshold.denominator}) + 1"
    )
    return (
        _with_shingles(items.select("item_id", "text").distinct(), [width])
        .selectExpr("item_id", "array_distinct(shingles) AS shingles")
        .select(
            "*",
            *named_exprs(
                item_no="monotonically_increasing_id()",
                size="size(shingles)",
                needed=min_overlap_sql,
            ),
        )
    )


def _get_shingle_widths(items: DataFrame, width: int) -> list[int]:
    """Return the document shingle widths: `width` and the word count of any shorter item."""
    lengths = items.selectExpr("size(split(shingles[0], ' ')) AS words").distinct()
    return sorted({width, *(row.words for row in lengths.collect())})


def _build_item_sketches(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per item sketch `hash`, with the `min_hits` that containment guarantees."""
    max_missing_ratio = 1 - threshold
    max_missing_sql = f"div(shiftleft(1L, partition) * {max_missing_ratio.numerator}, {max_missing_ratio.denominator})"
    hashes_sql = (
        "sort_array(array_distinct(transform(shingles, shingle -> xxhash64(shingle))))"
    )
    return (
        items.selectExpr("*", f"{_PARTITION_SQL.format('size')} AS partition")
        .selectExpr(
            "*",
            f"slice({hashes_sql}, 1, int({max_missing_sql} + 1 + {EXTRA_SKETCH_HASHES})) AS sketch",
        )
        .selectExpr(
            "item_no",
            "partition",
            "needed",
            "size(sketch) - (size - needed) AS min_hits",
            "explode(sketch) AS hash",
        )
    )


def _max_sketch_hash_sql(sketches: DataFrame) -> str:
    """Build SQL for the maximum hash a document's sketch needs, given its `windows` count."""
    # Safe to collect: sizes are 32-bit integers, so there are at most 32 partitions.
    partitions = sketches.groupBy("partition").agg(
        *named_exprs(
            fits_from=_PARTITION_SQL.format("min(needed)"), ceiling="max(hash)"
        )
    )
    cases = [
        f"if(windows > {2**row.fits_from // 2}, {row.ceiling}L, NULL)"
        for row in partitions.collect()
    ]
    return f"greatest({', '.join([*cases, 'bigint(NULL)', 'bigint(NULL)'])})"


def _containment_join(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    ratio = Fraction(threshold).limit_denominator(10**6)
    items = materialize(_build_item_shingles(items, width, ratio)).filter("size > 0")
    sketches = materialize(_build_item_sketches(items, ratio))
    max_hash_sql = _max_sketch_hash_sql(sketches)
    widths = _get_shingle_widths(items, width)

    def build_doc_sketches(df: DataFrame) -> DataFrame:
        hashed = _with_shingles(
            select_with_row_key(df, "text"), widths, f"xxhash64({_SHINGLE_TEXT_SQL})"
        )
        with_counts = hashed.selectExpr("*", "size(shingles) AS windows")
        return (
            explode_items(with_counts, "shingles", "hash")
            .filter(f"hash <= {max_hash_sql}")
            .drop("shingles")
        )

    candidates = materialize(
        join_dimension(
            build_doc_sketches(docs),
            sketches,
            "hash",
            "inner",
            sample=build_doc_sketches(sample_keys(docs)),
        )
        .filter("windows >= needed")
        .groupBy(*ROW_KEY, "item_no", "min_hits")
        .agg(*named_exprs(hits="size(collect_set(hash))"))
        .filter("hits >= min_hits")
        .select(*ROW_KEY, "item_no")
    )
    candidate_docs = select_with_row_key(docs, "doc_id", "text").join(
        candidates, ROW_KEY, "left_semi"
    )
    doc_shingles = _with_shingles(candidate_docs, widths).selectExpr(
        *ROW_KEY, "doc_id", "explode(array_distinct(shingles)) AS shingle"
    )
    item_shingles = join_dimension(candidates, items, "item_no", "inner").selectExpr(
        "* EXCEPT (shingles)", "explode(shingles) AS shingle"
    )
    return (
        item_shingles.join(doc_shingles, [*ROW_KEY, "shingle"])
        .distinct()
        .groupBy(*ROW_KEY, "doc_id", "item_no", "item_id", "size", "needed")
        .count()
        .filter("count >= needed")
        .selectExpr(*ROW_KEY, "doc_id", "item_id", "count / size AS containment")
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `item_id` and exact `containment` for all pairs that meet the threshold.

    `items` must have `item_id` and `text` columns. Words are lowercased runs of letters and digits,
    so matching ignores punctuation and whitespace. A text with fewer than `shingle_words` words
    forms a single shingle, and such an item matches any document that contains its words
    consecutively. Null texts and texts without words never match. Null ids are preserved, and both
    inputs are deduplicated. Other columns are ignored. If either input is empty, so is the result.
    """
    return _containment_join(docs, items, shingle_words, threshold).drop(*ROW_KEY)


def mark_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Annotate every document row with its `find_leaks` matches.

    Adds `contaminated`, the sorted `item_ids` and the maximum `containment` (0 if nothing matches),
    replacing any existing columns with those names.
    """
    leaks = _containment_join(docs, items, shingle_words, threshold)
    leaks_by_doc = leaks.groupBy(*ROW_KEY).agg(
        *named_exprs(
            item_ids="sort_array(collect_set(item_id))", containment="max(containment)"
        )
    )
    return join_results(
        docs,
        materialize(leaks_by_doc),
        contaminated="containment IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        containment="coalesce(containment, 0D)",
    )
