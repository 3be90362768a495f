"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa

import corpus_pipeline
from cohortkit.llm.jobs import default_tokenizer
from cohortkit.llm.piece_model import Decoder
from cohortkit.runtime import local_table, materialize
from tests.llm.brute_force import find_similar_pairs
from tests.llm.corpora import (
    make_edge_case_documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import rows, read_arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"


def test_each_stage_drops_expected_documents(spark, data):
    item = make_random_text(20, "item")
    text = make_random_text(200, "text")
    data.add_rows("benchmark", "item_id bigint, text string", [(1, item)])
    injected_docs = [
        (20, text),
        (21, f"{text} \n"),
        (22, f"{text} more"),
        (23, f"{make_random_text(50, 'leak')} {item}"),
    ]
    docs_df = with_conflicting_columns(
        local_table(
            spark,
            [(*doc, "en") for doc in make_edge_case_documents() + injected_docs],
            DOCUMENTS_SCHEMA,
        )
    )
    columns, ids_per_stage = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data.path))
        ids_per_stage.append([row[0] for row in rows(docs_df.select("doc_id"))])
    assert ids_per_stage == [
        [None, None, -9, 5, 6, 7, 7, 8, 8, 20, 21, 22, 23],
        [None, -9, 5, 6, 7, 8, 8, 21, 22, 23],
        [None, -9, 5, 6, 7, 8, 8, 21, 23],
        [None, -9, 5, 6, 7, 8, 8, 21],
        [None, -9, 5, 6, 7, 8, 8, 21],
    ]
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids)
        for row in docs_df.collect()
    )


def test_sample_output_is_deduplicated_decontaminated_and_round_trips(
    spark, sample_dir
):
    result = corpus_pipeline.run(spark, sample_dir).toArrow()
    texts = dict(
        rows(read_arrow_table(sample_dir, "documents").select(["doc_id", "text"]))
    )
    retained_texts = [texts[doc_id] for doc_id in result["doc_id"].to_pylist()]
    assert 0.8 * len(texts) < len(retained_texts) < len(
        set(texts.values())
    ) and not find_similar_pairs(retained_texts)
    assert not any(
        item in text
        for item in read_arrow_table(sample_dir, "benchmark")["text"].to_pylist()
        for text in retained_texts
    )
    decoded = Decoder(default_tokenizer(spark).model).decode(
        result["token_ids"].combine_chunks()
    )
    assert decoded.cast(pa.string()).to_pylist() == retained_texts


def test_empty_corpus_produces_empty_output(spark, data):
    data.add_rows("benchmark", "item_id bigint, text string", [])
    data.add_rows("documents", DOCUMENTS_SCHEMA, [])
    result_df = corpus_pipeline.run(spark, data.path)
    assert (
        result_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result_df.isEmpty()
    )
