"""The corpus pipeline as a whole, and the forms of the corpus queries' columns."""

import re

import corpus_pipeline
import pytest
from tests.conftest import data_dir

from carelens.llm import queries, simhash
from carelens.llm.text import read_documents


def test_stages_run_in_order_and_their_decisions_take_effect(spark):
    base = data_dir("sf0.001")
    assert [name for name, _ in corpus_pipeline.STAGES] == [
        "quality rules", "line dedup", "near-duplicates", "source mix", "tokens"]
    given = read_documents(spark, base)
    docs, sizes = given, [given.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        docs = stage(spark, docs, base).checkpoint()
        assert docs.schema.names == given.schema.names
        sizes.append(docs.count())
    rejected = {r["doc_id"] for r in queries.quality_verdicts(spark, base).where("not kept").collect()}
    assert rejected and not rejected & {r["doc_id"] for r in docs.collect()}
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0
    groups = simhash.near_duplicates(docs)
    assert groups.select("fingerprint").distinct().count() == docs.count()
    made = corpus_pipeline.run(spark, base).collect()
    assert {r["doc_id"] for r in made} <= {r["doc_id"] for r in docs.collect()}
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert made and all(r["text"] == texts[r["doc_id"]] and r["n_tokens"] == len(r["token_ids"]) for r in made)


HEX = {"ids_sha256": 64, "decoded_sha256": 64, "base_sha256": 64, "edited_sha256": 64, "kept_sha256": 64}


@pytest.mark.parametrize("query, columns", [
    (queries.mixed_sources, "doc_id size source_size target taken"),
    (queries.deduplicated_lines, "doc_id text removed_lines"),
    (queries.encoded_round_trip, "doc_id n_tokens ids_sha256 decoded_sha256"),
    (queries.quality_verdicts, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    (queries.near_duplicate_groups, "doc_id fingerprint component_id"),
    (queries.toxicity_severity, "doc_id severity"),
    (queries.secret_spans, "doc_id n_assign n_access n_hex base_sha256 spans"),
    (queries.document_sketches, "doc_id n_chars edited_sha256 fingerprint edited_fingerprint near_edited near_next"),
    (queries.token_totals, "doc_id n_bytes n_tokens over_limit"),
    (queries.deduplicated_passages, "doc_id n_words n_removed kept_sha256"),
    (queries.benchmark_like_sample, "doc_id n_features weight score rank"),
])
def test_queries_return_every_document_in_the_stated_form(spark, query, columns):
    base = data_dir("sf0.001")
    got = query(spark, base)
    assert got.columns[:len(columns.split())] == columns.split()
    rows = got.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r["doc_id"] for r in read_documents(spark, base).collect())
    for name, digits in HEX.items():
        assert name not in got.columns or all(re.fullmatch(f"[0-9a-f]{{{digits}}}", r[name]) for r in rows)
    if query is queries.near_duplicate_groups:
        assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) for r in rows)
