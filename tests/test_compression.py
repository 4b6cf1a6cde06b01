import gzip

import pytest

from answerloom import JobError, OutputFolder
from answerloom.backends.stand_ins import DigestModel
from answerloom.queries import common, generating
from answerloom.session import create_local_dataframe
from answerloom.sinks.formats import FORMATS
from tests.support import (
    answer,
    make_job,
    part_files,
    parse_strict_json,
    make_text_source,
    collect_tuples,
)


def test_template_sweep_writes_full_records_as_compressed_jsonl(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(common, "scratch_path", lambda _, label: str(tmp_path / label))
    documents = [(doc_id, f"text {doc_id} " * 500, "en") for doc_id in range(20)]
    documents_df = create_local_dataframe(
        spark, documents, "doc_id bigint, text string, lang string"
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert generating.sweep_prompt_templates(spark, str(tmp_path)).count() == 3 * len(
        documents
    )

    n_bytes = sum(part.stat().st_size for part in part_files(tmp_path / "outputs"))
    assert n_bytes < sum(len(text) for _, text, _ in documents)
    lines = b"".join(
        gzip.decompress(part.read_bytes())
        for part in part_files(tmp_path / "outputs/plain.jsonl")
    )
    saved_records = sorted(
        tuple(parse_strict_json(line).values()) for line in lines.splitlines()
    )
    assert saved_records == [
        (doc_id, text, lang, answer(text), text) for doc_id, text, lang in documents
    ]


@pytest.mark.parametrize("output_format", FORMATS)
def test_compressed_output_can_be_located_and_read(spark, tmp_path, output_format):
    texts = ["a,b", "line\nbreak", 'say "hi"']
    job = make_job(
        spark, tmp_path, DigestModel(), output_format=output_format, compression="gzip"
    )
    job.run(make_text_source(spark, texts))
    output = OutputFolder(spark, job.config.output_dir).locate("experiment")
    assert all(".gz" in part.suffixes for part in part_files(output.path))
    assert sorted(collect_tuples(output.read(spark).select("id", "text"))) == list(
        enumerate(texts)
    )


def test_unknown_compression_codec_is_rejected_before_run(spark, tmp_path):
    with pytest.raises(JobError, match="compression"):
        make_job(spark, tmp_path, DigestModel(), compression="rar")
