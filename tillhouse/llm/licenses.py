"""Detect licenses by the digest of their canonical text.

Copies of a license differ only in case, punctuation, line breaks, copyright lines and spelling.
Canonicalization removes just those differences, so a single hash join finds every copy. A text
with even one changed word does not match, since the change may alter the license terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs
from tillhouse.llm.known_licenses import known_digests, known_licenses
from tillhouse.operators.joins import join_dimension

# Maps spellings that are equivalent in license text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}

# Matches a copyright line, including inside a comment. Wrapped sentences starting with "copyright"
# and clauses numbered (c) do not match, because no year or copyright symbol follows.
COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+"
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9]{4}|[<\[{]y)|\(c\)[ \t]*+[0-9]{4}|©).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)


def canonicalize_lines(text: Column) -> Column:
    """Return lowercase alphanumeric lines with spelling normalized and copyright lines removed."""
    cleaned = F.regexp_replace(
        F.regexp_replace(
            F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE_PATTERN, ""
        ),
        r"[^\p{L}\p{N}&\n]+",
        "",
    )
    spellings = F.array(
        *(F.array(*map(F.lit, pair)) for pair in EQUIVALENT_SPELLINGS.items())
    )

    def normalize_spelling(acc: Column, pair: Column) -> Column:
        # `contains` is several times faster than a `replace` with no matches.
        has_match = acc.contains(pair[0])
        return F.when(has_match, F.replace(acc, pair[0], pair[1])).otherwise(acc)

    return F.split(F.aggregate(spellings, cleaned, normalize_spelling), "\n")


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Compute the `digest` of each canonical `text`, keeping the lowest `license_id` per digest."""
    canonical = F.array_join(canonicalize_lines(F.col("text")), "").alias("canonical")
    return (
        licenses.select("license_id", canonical)
        .filter("canonical != ''")
        .groupBy(*named_exprs(digest="sha2(canonical, 256)"))
        .agg(*named_exprs(license_id="min(license_id)"))
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Match each document's full text and each full line against known licenses and notices.

    Returns `doc_id`, the `text_digest` of the canonical text, the `license_id` matching the full
    text (or null), the sorted `licenses` matching the text or any line, and `has_license`.
    The `licenses` argument is a table of `license_id` and `text`. If omitted, `known_licenses` and
    `known_digests` are used.

    Null text is treated as empty and never matches. Rows are deduplicated by ID (including null)
    and canonical text. Other columns are ignored. Empty input produces empty output.
    """
    if licenses is None:
        spark = docs.sparkSession
        digest_lookup = compute_license_digests(known_licenses(spark)).unionByName(
            known_digests(spark)
        )
    else:
        digest_lookup = compute_license_digests(licenses)
    candidates = (
        docs.select("doc_id", canonicalize_lines(F.col("text")).alias("lines"))
        .selectExpr("*", "sha2(array_join(lines, ''), 256) AS text_digest")
        .selectExpr(
            "doc_id",
            "text_digest",
            """explode(array_union(
                array(text_digest), transform(array_remove(lines, ''), line -> sha2(line, 256))
            )) AS digest""",
        )
    )
    return (
        join_dimension(candidates, digest_lookup, "digest")
        .groupBy("doc_id", "text_digest")
        .agg(
            *named_exprs(
                license_id="min(license_id) FILTER (WHERE digest = text_digest)",
                licenses="sort_array(collect_set(license_id))",
                has_license="count(license_id) > 0",
            )
        )
    )
