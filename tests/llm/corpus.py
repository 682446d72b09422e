"""Helpers for building small test corpora. All text is synthetic, generated from syllables."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu é ñ".split()
FUNCTION_WORDS = "the of and to in a is it".split()
# Column names that operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """doc shard bucket hash hashes words lines shingle place windows kept row rank label
    score count counts group n_lines n_words item_id contaminated others _hash_a _salt
    a.b""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(FUNCTION_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def random_sentence(rng: random.Random, n_words: int) -> str:
    return " ".join(random_word(rng) for _ in range(n_words)).capitalize() + "."


def prose(rng: random.Random, lines: int = 4) -> str:
    return "\n".join(random_sentence(rng, rng.randint(10, 30)) for _ in range(lines))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions or deletions."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [
            random_word(rng) for _ in range(rng.choice([0, 1, 1, 2]))
        ]
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows with null, empty, blank and long texts, null and duplicate ids, and a duplicate row."""
    rng = random.Random(first_id)
    dup_text, other_text = prose(rng), prose(rng)
    texts = [None, None, "", "", " \t\r\n\n", "x", "\0 😀 İß\x1c ", "y" * 70_000]
    rows = list(enumerate([*texts, prose(rng, 1500)], first_id))
    dup_id = first_id + len(rows)
    return [
        *rows,
        (dup_id, dup_text),
        (dup_id, dup_text),
        (dup_id, other_text),
        (None, other_text),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS`."""
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return docs.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
