"""Test the built-in queries on the sample corpus against brute-force results or labels."""

import re
import struct
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import test_decontamination, test_jaccard_join, test_substring_dedup
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_quality_rules import compute_expected_metrics
from tests.support import assert_matches_sql, assert_rows, collect_tuples
from tillhouse.crosscheck import get_reference_sql
from tillhouse.llm import __main__ as command_line
from tillhouse.llm import bpe, queries
from tillhouse.llm.quality_rules import COUNT_COLUMNS


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def rows(folder) -> list[tuple]:
    return collect_tuples(
        pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"])
    )


def test_cli_detects_license_notices(spark, folder, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["license_matches", "--data", folder, "--out", f"{tmp_path}/out"])
    expected = [
        (doc_id, bool(re.search("(?i)license|rights reserved", text)))
        for doc_id, text in rows
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "has_license"), expected
    )


def passes_luhn(number: str) -> bool:
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


def test_replaces_valid_pii_and_preserves_other_text(spark, folder, rows):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymised = dict(
        collect_tuples(
            queries.pseudonymised_texts(spark, folder).select("doc_id", "text")
        )
    )
    assert any(pii_pattern.search(text) for _, text in rows)
    for doc_id, text in rows:
        for value in pii_pattern.findall(text):
            assert (value in pseudonymised[doc_id]) == (
                value.isdigit() and not passes_luhn(value)
            )
        assert pseudonymised[doc_id] == text or re.search(r"\d|AKIA", text)


def test_boilerplate_removal(spark, folder):
    query = queries.boilerplate_removal
    assert_matches_sql(query(spark, folder), get_reference_sql(query), folder)


def test_repeated_passage_removal(spark, folder, rows):
    expected = [
        (*id_and_sizes, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in test_substring_dedup.brute_force(
            rows, 50
        )
    ]
    assert_rows(queries.repeated_passage_removal(spark, folder), expected)


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_predicts_held_out_labels_without_label_leakage(
    spark, folder, tmp_path, query, label, fold, folds
):
    labels = dict(
        collect_tuples(
            pq.read_table(f"{folder}/labels.parquet", columns=["doc_id", label])
        )
    )
    held_out_ids = {
        doc_id for doc_id in labels if crc32(str(doc_id).encode()) % folds == fold
    }
    corrupted_labels = [
        value ^ (doc_id in held_out_ids) for doc_id, value in labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(labels), label: corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    scored_rows = collect_tuples(query(spark, str(tmp_path)).drop("line_scores"))
    assert_rows(query(spark, folder).drop("line_scores"), scored_rows)
    assert {
        doc_id for doc_id, is_held_out, _, _ in scored_rows if is_held_out
    } & labels.keys() == held_out_ids
    assert (
        np.mean(
            [
                prediction == labels[doc_id]
                for doc_id, *_, prediction in scored_rows
                if doc_id in held_out_ids
            ]
        )
        >= 0.95
    )


def test_benchmark_leaks(spark, folder, rows):
    items = collect_tuples(pq.read_table(f"{folder}/benchmark.parquet"))
    leaks_df = queries.benchmark_leaks(spark, folder).selectExpr(
        "doc_id", "explode(item_ids)"
    )
    assert_rows(
        leaks_df,
        [pair[:2] for pair in test_decontamination.brute_force(rows, items, 5, 80)],
    )


def test_quality_verdicts_have_exact_counts_and_keep_high_quality_documents(
    spark, folder, rows
):
    verdicts_df = queries.quality_verdicts(spark, folder)
    expected = [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    assert_rows(verdicts_df.select("doc_id", *COUNT_COLUMNS, "base_failed"), expected)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_tuples(
            labelled_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] >= 0.95 and retention_rates[0] < retention_rates[1]


def test_near_duplicates(spark, folder, rows):
    assert_rows(
        queries.near_duplicates(spark, folder),
        test_jaccard_join.brute_force(rows, 4, 85),
    )


def test_token_round_trip(spark, folder, rows):
    reference_encoding = make_tiktoken_encoding(bpe.Vocabulary.load(queries.RANK_FILE))
    expected = []
    for doc_id, text in rows:
        token_ids = reference_encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.token_round_trip(spark, folder), expected)
