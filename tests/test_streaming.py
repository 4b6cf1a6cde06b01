import json
from datetime import datetime

from pyspark.sql.types import StructType

from answerloom.session import create_local_dataframe, session_settings
from answerloom.streaming.generation import generate_for_lines, generate_for_new_texts
from answerloom.streaming.monitoring import EndpointHealth, LoadCounts
from answerloom.streaming.responses import CurrentResponses
from answerloom.streaming.runner import start, watch_folder
from tests.compare import assert_same_rows
from tests.support import RecordingModel, answer, make_job, collect_tuples

LINE_SCHEMA = (
    "line_id bigint, file_name string, written_at timestamp_ntz, raw_line string"
)
RESPONSES_SCHEMA = (
    "call_id bigint, experiment_name string, record_id bigint, sent_at timestamp_ntz, status_code int, "
    "latency_ms int, reply_body string"
)
OLD = datetime(2020, 1, 1, 5, 59)
NEW = datetime(2025, 3, 1, 7, 30)
OLD_HOUR = datetime(2020, 1, 1, 5)
NEW_HOUR = datetime(2025, 3, 1, 7)


def run_batches_with_replay(spark, base_dir, ddl, batches, build_writer):
    """Restart the query for each batch, then replay the batch to simulate a crash just before its checkpoint commit."""
    input_dir = base_dir / "inbox"
    checkpoint_dir = base_dir / "checkpoint"
    input_dir.mkdir()

    def run_query():
        writer = build_writer(
            watch_folder(spark, str(input_dir), ddl, max_bytes_per_batch=1 << 20)
        ).trigger(availableNow=True)
        with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            start(spark, writer, str(checkpoint_dir)).awaitTermination()

    for batch_id, rows in enumerate(batches):
        create_local_dataframe(spark, rows, ddl).write.mode("append").parquet(
            str(input_dir)
        )
        run_query()
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (checkpoint_dir / "commits" / name).unlink(missing_ok=True)
        run_query()


def make_input_line_batches():
    valid = (1, "f", NEW, '{"text": "a"}')
    malformed = (2, "f", NEW, "oops")
    return [
        [valid, malformed, valid],
        [
            valid,
            malformed,
            (3, "f", OLD, '{"text": "a"}'),
            (4, "f", None, " "),
            (5, "f", NEW, "{}"),
        ],
    ]


def make_response_batches():
    def make_call(call_id, record_id, sent_at, status_code, latency_ms):
        body = json.dumps({"choices": [{"text": f"text {call_id}"}]})
        return call_id, "run", record_id, sent_at, status_code, latency_ms, body

    first_batch = [
        make_call(1, 10, NEW, 429, 10),
        make_call(2, 20, NEW, 200, 30),
        make_call(3, 30, NEW, None, 60_000),
    ]
    return [
        first_batch,
        [
            *first_batch,
            make_call(4, 10, OLD, 200, None),
            make_call(5, 20, NEW, 200, 50),
            make_call(6, 30, OLD, 500, None),
        ],
    ]


def test_generates_and_saves_one_response_per_line(spark, tmp_path):
    model = RecordingModel(tmp_path)
    job = make_job(spark, tmp_path, model)
    schema = StructType.fromDDL("text string")
    run_batches_with_replay(
        spark,
        tmp_path,
        LINE_SCHEMA,
        make_input_line_batches(),
        lambda df: generate_for_lines(df, job, schema),
    )
    saved_df = (
        job.outputs.locate("experiment")
        .read(spark)
        .select("line_id", "generated_response")
    )
    assert sorted(collect_tuples(saved_df)) == [
        (1, answer("a")),
        (3, answer("a")),
        (5, answer("None")),
    ]
    assert model.asked() == ["None", "a", "a"]
    assert collect_tuples(
        job.outputs.quarantine.locate("experiment.input").read(spark)
    ) == [(2, "f", "bad_json", "oops")]


def test_deduplicates_texts_across_restarts(spark, tmp_path):
    model = RecordingModel(tmp_path)
    job = make_job(spark, tmp_path, model)
    batches = [
        [(5, "a"), (6, None)],
        [(1, "a"), (2, None), (3, ""), (4, "A")],
        [(7, "A")],
    ]
    run_batches_with_replay(
        spark,
        tmp_path,
        "id bigint, text string",
        batches,
        lambda df: generate_for_new_texts(df, job),
    )
    saved_df = job.outputs.locate("experiment").read(spark).select("id", "text")
    assert sorted(collect_tuples(saved_df)) == [(3, ""), (4, "A"), (5, "a"), (6, None)]
    assert model.asked() == ["", "A", "None", "a"]


def test_late_and_duplicate_lines_are_counted_by_event_hour(spark, tmp_path):
    counts = LoadCounts(spark, str(tmp_path / "table"))
    run_batches_with_replay(
        spark, tmp_path, LINE_SCHEMA, make_input_line_batches(), counts.follow
    )
    expected = [
        (NEW_HOUR, 6, 3, 0, 2, 1),
        (OLD_HOUR, 1, 0, 0, 1, 0),
        (None, 1, 0, 1, 0, 0),
    ]
    assert_same_rows(counts.read().collect(), expected)


def test_endpoint_health_counts_each_call_once(spark, tmp_path):
    health = EndpointHealth(spark, str(tmp_path / "table"))
    run_batches_with_replay(
        spark, tmp_path, RESPONSES_SCHEMA, make_response_batches(), health.follow
    )
    assert sorted(collect_tuples(health.read())) == [
        ("run", OLD_HOUR, 2, 0, 1, 0, None),
        ("run", NEW_HOUR, 4, 1, 1, 1, 30.0),
    ]


def test_failed_call_never_overwrites_successful_response(spark, tmp_path):
    responses = CurrentResponses(spark, str(tmp_path / "table"))
    run_batches_with_replay(
        spark, tmp_path, RESPONSES_SCHEMA, make_response_batches(), responses.follow
    )
    current_df = responses.read().select("record_id", "call_id", "generated_response")
    assert sorted(collect_tuples(current_df)) == [
        (10, 4, "text 4"),
        (20, 5, "text 5"),
        (30, 3, None),
    ]
