"""Flag low-quality documents using count-based heuristics and per-language perplexity outliers.

Perplexity above a language's accepted band indicates gibberish or another language. Perplexity
below it indicates boilerplate or repetition. The bands are estimated from the corpus itself, so no
labels or curated texts are needed.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sql import named_exprs
from tillhouse.llm import arrays
from tillhouse.llm.corpus_perplexity import fit_and_score
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.llm.texts import Lines, TextFunction, Texts, Words, flag_duplicate_hashes
from tillhouse.operators.joins import join_dimension
from tillhouse.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by a shingle that occurs more than once in that text."""
    shingles, offsets = words.shingles(REPEAT_WINDOW)
    _, is_duplicate = flag_duplicate_hashes(shingles, offsets)
    starts = arrays.concat_ranges(words.bounds[:-1], np.diff(offsets))[is_duplicate]
    newly_covered = np.minimum(np.diff(starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW)
    return arrays.segment_sums(newly_covered, np.searchsorted(starts, words.bounds))


def _compute_quality_counts(column: pa.Array) -> pa.Array:
    texts = Texts(column)
    words = Words(texts)
    lines = Lines(texts, words)
    n_whitespace = (
        np.diff(texts.bounds) - 1 - arrays.segment_sums(words.lengths, words.bounds)
    )
    symbol_mask = texts.data.tobytes().translate(
        bytes(byte in SYMBOLS for byte in range(256))
    )
    counts = [
        words.counts,
        pc.utf8_length(column).fill_null(0).to_numpy() - n_whitespace,
        np.diff(
            np.searchsorted(
                np.flatnonzero(np.frombuffer(symbol_mask, bool)), texts.bounds
            )
        ),
        arrays.segment_sums(lines.repeated(), lines.bounds),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def compute_perplexity_bands(
    scored: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Compute the median log perplexity, lower and upper margins, and median length per `lang`.

    The band extends `iqr_multiplier` interquartile ranges beyond the quartiles (Tukey's fences).
    Rows are deduplicated first so that copies of a text cannot skew the band. Values are rounded to
    bound the memory used by exact percentiles.
    """
    return (
        scored.select("lang", "n_words", "log_perplexity")
        .distinct()
        .groupBy("lang")
        .agg(
            *named_exprs(
                documents="count(*)",
                quartiles="percentile(round(log_perplexity, 3), array(0.25, 0.5, 0.75))",
                usual_words="exp(percentile(round(ln(n_words), 2), 0.5))",
            )
        )
        .filter(f"documents >= {min_documents}")
        .selectExpr(
            "*", f"{iqr_multiplier} * (quartiles[2] - quartiles[0]) + 0.001 AS reach"
        )
        .selectExpr(
            "lang",
            "usual_words",
            "quartiles[1] AS median",
            "quartiles[1] - quartiles[0] + reach AS below",
            "quartiles[2] - quartiles[1] + reach AS above",
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    iqr_multiplier: float = 3.0,
    min_documents: int = 20,
) -> DataFrame:
    """Return each row's `doc_id`, `COUNT_COLUMNS`, `base_failed`, `kept`, `perplexity` and band.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words covered by
    8-word shingles that repeat within the text. A document fails the base rules if it has too few
    words or too many repeated words. It is kept if it passes them and its perplexity is within the
    band (inclusive). The band is wider for texts shorter than the median, because a mean over fewer
    words has higher variance.

    One duplicate is enough for the model to memorise a text, making its low perplexity
    uninformative. Duplicated texts therefore get a lower bound of 0, unless they occur at least
    `min_documents` times, in which case they are treated as boilerplate.

    If no model is given, one is fitted on `docs`. Null text has no words, and a null `lang` is
    treated as a separate language. Perplexity filtering is skipped for languages that are missing
    from the model or have fewer than `min_documents` distinct texts passing the base rules. Null
    ids and duplicate rows pass through. Other columns are ignored, and empty input produces empty
    output.
    """
    counts_fn = TextFunction(
        _compute_quality_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    base_failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    texts = docs.select("doc_id", "lang", "text")
    if model:
        scored = materialize(model.score(texts, measure=counts_fn))
    else:
        scored = fit_and_score(texts, measure=counts_fn)
    scored = scored.select("doc_id", "lang", "measured.*", "log_perplexity")
    fingerprint_expr = "xxhash64(lang, n_words, log_perplexity) AS likeness"
    scored = scored.selectExpr("*", f"{base_failed} AS base_failed", fingerprint_expr)
    valid_docs = scored.filter("NOT base_failed AND NOT isnan(log_perplexity)")
    # Safe to broadcast: there is at most one row per language in the model.
    bands = F.broadcast(
        compute_perplexity_bands(valid_docs, iqr_multiplier, min_documents)
    )
    margin_scale = "sqrt(greatest(1, usual_words / greatest(n_words, 1)))"
    dup_counts = valid_docs.groupBy("likeness").agg(*named_exprs(copies="count(*)"))
    return (
        join_dimension(
            scored,
            dup_counts.filter(f"copies > 1 AND copies < {min_documents}"),
            "likeness",
        )
        .join(bands.withColumnRenamed("lang", "band"), F.expr("lang <=> band"), "left")
        .select(
            "*",
            *named_exprs(
                perplexity="exp(nanvl(log_perplexity, NULL))",
                min_perplexity=f"exp(median - below * {margin_scale}) * int(copies IS NULL)",
                max_perplexity=f"exp(median + above * {margin_scale})",
            ),
        )
        .selectExpr(
            "doc_id",
            *COUNT_COLUMNS,
            "base_failed",
            """NOT base_failed
                AND coalesce(perplexity BETWEEN min_perplexity AND max_perplexity, true) AS kept""",
            "perplexity",
            "min_perplexity",
            "max_perplexity",
        )
    )
