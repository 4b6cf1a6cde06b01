"""Token counting for text columns."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, arrow_udf, lit, replace, size, split
from pyspark.sql.types import IntegerType

_TOKENIZER_BATCH_SIZE = 256


def count_words(text: Column) -> Column:
    """Count words delimited by space, tab, CR or LF, as a model-independent token count."""
    for separator in "\t\r\n":
        text = replace(text, lit(separator), lit(" "))
    return size(array_remove(split(text, " "), ""))


def count_tokens(text: Column, tokenizer_uri: str) -> Column:
    """Count tokens using the model's ``tokenizer.json`` on shared storage. ``text`` must not contain nulls."""

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        filesystem, path = fs.FileSystem.from_uri(tokenizer_uri)
        with filesystem.open_input_stream(path) as file:
            tokenizer = Tokenizer.from_buffer(file.read())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            for start in range(0, len(texts), _TOKENIZER_BATCH_SIZE):
                encodings = tokenizer.encode_batch(
                    texts[start : start + _TOKENIZER_BATCH_SIZE].to_pylist()
                )
                yield pa.array(map(len, encodings), pa.int32())

    return arrow_udf(count_batch_tokens, IntegerType())(text)
