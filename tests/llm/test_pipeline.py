"""Tests for the pipeline stages, using the sample corpus plus synthetic edge cases."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from panelrank.llm.corpus import SCHEMAS, read_table, store
from panelrank.session import create_local_dataframe
from tests.llm.building import random_text
from tests.llm.test_bpe import encode_with_reference

JUNK, CLEAN, COPY, QUOTING, NEAR_COPY, LEAK = range(10_000, 10_006)
NULL, EMPTY, LONG = range(20_000, 20_003)


@pytest.fixture(scope="module")
def steps(spark, small_market) -> list[list]:
    """Return the input rows followed by the output rows of each stage."""
    rng = random.Random(27)
    tables = {
        name: pq.read_table(f"{small_market}/{name}.parquet").to_pandas()
        for name in SCHEMAS
    }
    quality_docs = (
        tables["documents"]
        .merge(tables["labels"])
        .query("quality == 1 and lang == 'en'")
    )
    vocabulary = " ".join(quality_docs.text).split()

    def make_line(n_words: int = 150) -> str:
        return " ".join(rng.choices(vocabulary, k=n_words))

    clean_text = make_line()
    texts = {
        JUNK: make_line().replace(" ", "### "),
        CLEAN: clean_text,
        COPY: clean_text,
        QUOTING: f"{make_line()}\n{clean_text}",
        NEAR_COPY: f"{clean_text} {make_line(3)}",
        LEAK: f"{make_line()} {tables['benchmark'].text[0]}",
        None: make_line(),
        LONG: "\n".join(make_line() for _ in range(1_000)),
    }
    rows = [(n, text, None, None, len(text)) for n, text in texts.items()]
    rows += [rows[1], (NULL, None, None, None, None), (EMPTY, "", "en", "", 0)]
    edge_cases = create_local_dataframe(spark, rows, SCHEMAS["documents"])
    docs = (
        read_table(spark, small_market, "documents")
        .where("n_chars < 600")
        .union(edge_cases)
    )
    stage_dfs = [
        docs.selectExpr(
            "*", "'given' AS score", "1 AS removed_runs", "2 AS contaminated"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], small_market)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_removes_only_expected_documents(steps):
    ids_by_stage = [
        {row.doc_id for row in rows} & {None, *range(JUNK, LEAK + 1)} for rows in steps
    ]
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids == [{JUNK}, {COPY}, {NEAR_COPY}, {LEAK}, set()]
    assert [row.doc_id for row in steps[-1]].count(CLEAN) == 1


def test_updates_n_chars_of_shortened_texts_and_preserves_clean_rows(steps):
    before, after = (
        {row.doc_id: row for row in rows} for rows in (steps[0], steps[-2])
    )
    assert after[QUOTING].text == before[QUOTING].text.split("\n")[0]
    assert (
        after[QUOTING].n_chars == len(after[QUOTING].text)
        and after[CLEAN] == before[CLEAN]
    )


def test_long_clean_text_is_unchanged(steps):
    before, after = (
        [row for row in rows if row.doc_id == LONG] for rows in (steps[0], steps[-2])
    )
    assert before == after


def test_null_and_empty_texts_are_filtered_consistently_and_pass_later_stages(
    spark, small_market, steps
):
    assert len({row.doc_id for row in steps[1]} & {NULL, EMPTY}) != 1
    docs = create_local_dataframe(
        spark, [(NULL, None), (EMPTY, "")], "doc_id bigint, text string"
    )
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = store(stage(spark, docs, small_market))
    assert sorted(docs.collect()) == [(NULL, 0, [], True), (EMPTY, 0, [], True)]


def test_final_stage_tokenizes_remaining_documents(steps):
    expected = {row.doc_id: encode_with_reference(row.text) for row in steps[-2]}
    assert {row.doc_id: row.token_ids for row in steps[-1]} == expected
    assert all(row.round_trips for row in steps[-1])


def test_drops_multiline_near_duplicate_when_near_dedup_runs_first(spark, folder):
    rng = random.Random(36)
    *shared, last, other = (random_text(rng, 40) for _ in range(7))
    texts = [[*shared, last], [*shared, f"{last} edited"], [shared[0], other]]
    rows = [(n, "\n".join(lines), None, None, None) for n, lines in enumerate(texts)]
    create_local_dataframe(spark, rows, SCHEMAS["documents"]).write.parquet(
        f"{folder}/documents.parquet"
    )
    stages = [
        (name, dict(corpus_pipeline.STAGES)[name])
        for name in ("near_dedup", "line_dedup")
    ]
    result = corpus_pipeline.run(spark, folder, stages=stages).select("doc_id", "text")
    assert sorted(result.collect()) == [rows[0][:2], (2, other)]


def test_all_stages_handle_empty_tables(spark, folder):
    for name in ("documents", "labels", "benchmark"):
        create_local_dataframe(spark, [], SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, folder).count() == 0
