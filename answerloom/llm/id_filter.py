"""A Bloom filter on ids, used to avoid shuffling rows that cannot match in a join."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

# Maximum filter size in 64-bit words (16 MB). Beyond this, more ids only increase the false positive rate.
MAX_WORDS = 1 << 21

_IDS_PER_WORD = 4


def build_bloom_filter(
    df: DataFrame, id_column: str, n_rows: int
) -> Callable[[Column], Column]:
    """Build a Bloom filter over the ids of ``n_rows`` materialized rows and return its membership predicate.

    The predicate has no false negatives and few false positives. Each id sets two bits in a single word.
    """
    n_words = min(n_rows // _IDS_PER_WORD + 1, MAX_WORDS)

    def hash_to_index_and_mask(id_: Column) -> tuple[Column, Column]:
        bit_a, bit_b = (
            call_function("shiftleft", lit(1).cast("long"), F.hash(id_, lit(n)))
            for n in (1, 2)
        )
        return pmod(xxhash64(id_), lit(n_words)), bit_a.bitwiseOR(bit_b)

    word_idx, mask = hash_to_index_and_mask(col(id_column))
    nonzero_words = df.groupBy(word_idx).agg(bit_or(mask)).toArrow()
    words = np.zeros(n_words, np.int64)
    words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    broadcast_words = df.sparkSession.sparkContext.broadcast(words)

    @arrow_udf("boolean")
    def has_bits(word_indices: pa.Array, masks: pa.Array) -> pa.Array:
        return pa.array(
            masks.to_numpy() & ~broadcast_words.value[word_indices.to_numpy()] == 0
        )

    return lambda id_: has_bits(*hash_to_index_and_mask(id_))
