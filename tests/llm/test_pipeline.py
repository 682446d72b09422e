"""End-to-end pipeline tests on a corpus with each kind of defect. The toxic text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_edge_case_rows,
    prose,
    random_sentence,
)
from tests.support import make_arrow_table, assert_rows, collect_tuples
from tillhouse.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
RNG = random.Random(0)
CLEAN_TEXTS = [prose(RNG, 9) for _ in range(60)]
BENCHMARK_ITEM = random_sentence(RNG, 30)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(1)
    texts = [
        f"Accept cookies\n{text}" if i < 20 else text
        for i, text in enumerate(CLEAN_TEXTS)
    ]
    texts += [
        CLEAN_TEXTS[30],
        apply_random_edits(rng, CLEAN_TEXTS[31], 1),
        f"{prose(rng)} {BENCHMARK_ITEM}",
        "ACCEPT COOKIES",
    ]
    labels = [(i, 0) for i in range(0, 60, 2)] + [(100 + i, 1) for i in range(0, 12, 2)]
    toxic_texts = [f"You idiot. {prose(rng)} Stupid loser." for _ in range(12)]
    rows = [
        (k, t, "aa", None, len(t))
        for k, t in (*enumerate(texts), *enumerate(toxic_texts, 100))
    ]
    tables = {
        "documents": make_arrow_table(DOCUMENTS_SCHEMA, rows),
        "labels": make_arrow_table("doc_id bigint, toxic int", labels),
        "benchmark": make_arrow_table(
            "item_id bigint, text string", [(1, BENCHMARK_ITEM), (2, None)]
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(table, path / f"{name}.parquet")
    return str(path)


def test_encodes_only_clean_text(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert_rows(result.select("doc_id", "text"), list(enumerate(CLEAN_TEXTS)))
    assert result.filter("n_tokens != size(ids) OR n_tokens = 0").isEmpty()


def test_drop_boilerplate_recomputes_n_chars(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cleaned_df = corpus_pipeline.drop_boilerplate(spark, docs, folder)
    assert cleaned_df.dtypes == docs.dtypes
    assert cleaned_df.filter(
        "n_chars != length(text) OR text ILIKE '%cookies%'"
    ).isEmpty()


@pytest.mark.parametrize(
    "rows, copies", [(make_edge_case_rows(), 2), ([], 0)], ids=["odd rows", "no rows"]
)
def test_every_stage_handles_edge_cases_and_empty_input(spark, folder, rows, copies):
    docs = input_df = make_documents_df(spark, rows)
    *filters, (_, tokenise) = corpus_pipeline.STAGES
    for _, stage in filters:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
    retained_rows = collect_tuples(docs.selectExpr("doc_id", "coalesce(text, '')"))
    assert len(retained_rows) == len(rows) - copies
    assert_rows(tokenise(spark, docs, folder).select("doc_id", "text"), retained_rows)
