import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from answerloom.llm.parcels import PackedRecordLayout
from answerloom.llm.texts import Words, split_batches_by_size

TEXTS = st.lists(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"12345678", b" ", b"\n"]), max_size=20
    ).map(b"".join)
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = [text.split() for text in texts]
    ngrams = [
        [
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n, 0) + bool(tokens))
        ]
        for tokens in tokenized
    ]
    words = Words.of(texts)
    hashes, counts = words.grams(words.hashes(), n)
    assert counts.tolist() == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), hashes.tolist(), strict=True))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_splitting_batches_by_byte_size_preserves_all_rows():
    texts = ["aaa", None, "b" * 50, "", "cc", "dd"]
    batches = [
        batch["text"].to_pylist()
        for batch in split_batches_by_size([pa.record_batch({"text": texts})], 10)
    ]
    assert batches == [texts[:3], texts[3:]]


def test_packed_records_are_partitioned_by_bucket():
    layout = PackedRecordLayout(value=np.int64, small=np.int32)
    values = np.arange(1000)
    packed = pa.table(layout.pack(values.view(np.uint64), 300, values, -values))
    value, small = layout.unpack(packed.filter(packed["bucket"].to_numpy() == 299))
    assert (len(packed), value.tolist(), small.tolist()) == (
        300,
        [299, 599, 899],
        [-299, -599, -899],
    )
