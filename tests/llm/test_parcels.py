import numpy as np
import pyarrow as pa
import pytest

from answerloom.llm import parcels
from answerloom.llm.parcels import PackedRecordLayout
from answerloom.llm.repeated_spans import remove_repeated_spans
from answerloom.queries.common import read_table
from tests.compare import data_dir
from tests.support import collect_tuples

N_RECORDS, N_SENDERS, N_BUCKETS = 5000, 20, 23


@pytest.mark.parametrize(
    ("max_direct", "parcels_per_bucket"), [(N_BUCKETS, N_SENDERS), (N_BUCKETS - 1, 5)]
)
def test_two_stage_shuffle_packs_same_records_into_fewer_rows(
    spark, monkeypatch, max_direct, parcels_per_bucket
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", max_direct)
    layout = PackedRecordLayout(value=np.int64, is_odd=np.bool_)
    n_buckets = N_BUCKETS

    def pack_batches(batches):
        for batch in batches:
            for values in (batch["id"].to_numpy(), np.zeros(0, np.int64)):
                yield layout.pack(
                    values.astype(np.uint64), n_buckets, values, values % 2 == 1
                )

    def unpack_bucket(table):
        values, is_odd = layout.unpack(table)
        assert (is_odd == values % 2).all()
        return pa.table(
            {
                "bucket": table["bucket"][:1],
                "n_parcels": [len(table)],
                "values": [np.sort(values)],
            }
        )

    grouped = layout.shuffle(
        spark.range(0, N_RECORDS, 1, N_SENDERS), pack_batches, n_buckets
    )
    actual = sorted(
        collect_tuples(
            grouped.applyInArrow(
                unpack_bucket, "bucket int, n_parcels long, values array<long>"
            )
        )
    )
    assert actual == [
        (i, parcels_per_bucket, list(range(i, N_RECORDS, n_buckets)))
        for i in range(n_buckets)
    ]


def test_span_removal_is_identical_with_direct_and_two_stage_shuffle(
    spark, monkeypatch
):
    docs = read_table(spark, data_dir("sf0.001"), "documents").select("doc_id", "text")
    direct = sorted(
        collect_tuples(remove_repeated_spans(docs).select("doc_id", "text"))
    )
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    assert (
        sorted(collect_tuples(remove_repeated_spans(docs).select("doc_id", "text")))
        == direct
        != sorted(collect_tuples(docs))
    )
