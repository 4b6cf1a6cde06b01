import random
from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from answerloom.session import create_local_dataframe, session_settings
from answerloom.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import CLASHING_NAMES, documents, random_sentences
from tests.llm.test_quality import LABEL_SCHEMA, make_low_quality_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    texts = {
        id_: random_sentences(rng, 10) if id_ % 4 else make_low_quality_text(rng)
        for id_ in range(120)
    }
    passage = random_sentences(rng, 5)
    duplicates = {200: texts[1], 201: texts[2] + " More."}
    overlapping = {202: f"{texts.pop(3)}\n{passage}", 203: f"{passage}\n{texts.pop(5)}"}
    return (
        texts
        | duplicates
        | overlapping
        | {300: None, 301: "", 302: random_sentences(rng, 3000)}
    )


@pytest.fixture(scope="module")
def stage_rows(spark, tmp_path_factory, texts):
    """Run the pipeline and return the output rows of each stage."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(id_, int(id_ % 4 > 0 or id_ > 120)) for id_ in texts]
    create_local_dataframe(spark, labels, LABEL_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    rows = [
        (id_, text, None, ["a", "b", None][id_ % 3], text and len(text) or 0)
        for id_, text in texts.items()
    ]
    edge_case_rows = [rows[1], (None, texts[1], None, None, None), (None,) * 5]
    input_df = docs_df = documents(spark, [*rows, *edge_case_rows], DOCUMENT_SCHEMA)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(corpus_dir)), name)
        results.append(docs_df.collect())
    return results


@pytest.fixture(scope="module")
def results(stage_rows):
    return [[row for row in rows if row.doc_id is not None] for rows in stage_rows]


def test_deduplication_leaves_null_id_rows_unchanged(stage_rows, texts):
    null_id_rows = [
        Counter(row for row in rows if row.doc_id is None) for rows in stage_rows
    ]
    assert (
        texts[1] in {row.text for row in null_id_rows[0]}
        and null_id_rows[0] == null_id_rows[1] == null_id_rows[2]
    )
    assert (
        set(null_id_rows[3]) <= set(null_id_rows[2])
        and null_id_rows[3].total() == null_id_rows[4].total()
    )


def test_quality_filter_drops_only_low_quality_documents(results, texts):
    assert {row.doc_id for row in results[0]} == {
        id_ for id_ in texts if id_ % 4 or id_ > 120
    }


def test_deduplication_keeps_one_document_per_duplicate_group(results):
    assert sorted(row.doc_id for row in results[1]) == sorted(
        {row.doc_id for row in results[0]} - {200, 201}
    )


def test_span_deduplication_removes_only_second_occurrence(results, texts):
    (changed_row,) = set(results[2]) - set(results[1])
    remaining_text = texts[203].partition("\n")[2]
    assert tuple(changed_row) == (
        203,
        remaining_text,
        None,
        None,
        len(remaining_text),
        *CLASHING_NAMES,
    )
    assert len(results[2]) == len(results[1])


def test_mixing_samples_whole_documents_at_most_three_times(results):
    sample_counts = Counter(results[3])
    assert set(sample_counts) < set(results[2]) and 1 < max(sample_counts.values()) <= 3


def test_tokenization_encodes_every_sampled_row(results, library_encoding):
    texts = [(row.doc_id, row.text or "") for row in results[3]]
    encode = library_encoding.encode_ordinary
    expected = [
        (id_, len(encode(text)), sha256(text.encode()).hexdigest())
        for id_, text in texts
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.decoded_sha256) for row in results[4]], expected
    )


def test_pipeline_handles_empty_corpus_and_restores_session_config(spark, tmp_path):
    for name, ddl in (("documents", DOCUMENT_SCHEMA), ("labels", LABEL_SCHEMA)):
        create_local_dataframe(spark, [], ddl).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    with session_settings(spark, {corpus_pipeline.BATCH_SETTING: "12345b"}):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
        assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == "12345b"
