"""Main text extraction from web pages with a recurrent block labeller (based on Leonhardt et al., 2020).

A page is represented as a sequence of leaf blocks. Each block's feature vector encodes the tags and roles on its DOM
path, its hashed words, and a few size and position features. A bidirectional LSTM processes the sequence, so each
prediction can use the whole page as context. No manual labels are needed: training uses weak labels from pages with
article markup, plus synthetic layouts filled with sampled text. Extraction is a single pass with no shuffle.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    explode,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from answerloom.columns import column
from answerloom.llm import lstm
from answerloom.llm.page_blocks import (
    ROLE_BITS,
    TAG_BITS,
    BlockPage,
    Element,
    parse_blocks,
)
from answerloom.llm.page_layouts import MAIN_MARK, RandomLayout
from answerloom.llm.texts import ALPHANUMERIC, Words, split_batches_by_size, to_strings
from answerloom.session import create_local_dataframe, task_slots
from answerloom.storage.scratch import materialize_with_count

WORD_BITS = 8

_BATCH_BYTES = 512 << 10
_PATH_WIDTHS = (len(TAG_BITS), len(TAG_BITS), len(ROLE_BITS), len(ROLE_BITS))
_N_NUMERIC_FEATURES = 15
# Feature values never exceed 2, so training examples can be quantized to one byte per feature.
_QUANTIZATION_SCALE = 127
_N_INPUTS = sum(_PATH_WIDTHS) + _N_NUMERIC_FEATURES + (1 << WORD_BITS)
_BOILERPLATE_MASK = sum(ROLE_BITS.values()) - ROLE_BITS["content"] - ROLE_BITS["header"]
_LABELLED_BLOCKS_TYPE = pa.list_(
    pa.struct([("text", pa.string()), ("score", pa.float64())])
)


def train_block_labeller(
    pages: DataFrame,
    *,
    max_pages: int = 400,
    max_page_bytes: int = 256 << 10,
    max_blocks: int = 400,
    n_layouts: int = 4000,
    n_epochs: int = 8,
    html_column: str = "html",
) -> lstm.BiLstm:
    """Train the labeller on up to ``max_pages`` pages of at most ``max_page_bytes`` each, sampled by HTML hash.

    A sampled page is used directly as a training example if it has an ``<article>`` and at most ``max_blocks`` blocks.
    The sample also supplies the text for about ``n_layouts`` synthetic layouts. These limits apply only to training and
    ensure that all examples fit in one task. The model is independent of partitioning. Empty input still yields a model.
    """
    spark, html = pages.sparkSession, col("html")
    small_pages = pages.select(column(html_column).cast("string").alias("html")).filter(
        octet_length(html) <= max_page_bytes
    )
    # Downsample first, or every partition would send up to max_pages pages to a single task.
    candidates = small_pages.filter(
        pmod(xxhash64(html), lit(max(pages.count(), 1))) < 2 * max_pages
    ).distinct()
    sample, n_sampled = materialize_with_count(
        candidates.orderBy(xxhash64(html), html).limit(max_pages), "pages"
    )
    if not n_sampled:
        sample = create_local_dataframe(spark, [("",)], "html string")
        n_sampled = 1
    variants = sample.select(
        html,
        explode(sequence(lit(0), lit(ceil(n_layouts / n_sampled)))).alias("variant"),
    )
    seeded = variants.withColumn("seed", xxhash64(html, "variant")).repartition(
        min(task_slots(spark), 64), "seed"
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(
            (batch.rename_columns({"html": "text"}) for batch in batches), _BATCH_BYTES
        ):
            rows = zip(
                to_strings(batch["text"]),
                batch["variant"].to_pylist(),
                batch["seed"].to_pylist(),
                strict=True,
            )
            labelled = [
                (
                    _synthesize_page(text, seed)
                    if variant
                    else _weak_label_page(text, max_blocks)
                )
                for text, variant, seed in rows
            ]
            examples = {
                "seed": batch["seed"],
                "vectors": list(
                    map(
                        _quantize_vectors,
                        extract_block_features([page for page, _ in labelled]),
                    )
                ),
                "labels": [bytes(labels) for _, labels in labelled],
            }
            yield pa.record_batch(examples)

    def fit(examples: pa.Table) -> pa.Table:
        order = np.argsort(examples["seed"].to_numpy())
        vectors = [
            np.frombuffer(examples["vectors"][i].as_buffer(), np.uint8) for i in order
        ]
        labels = [np.frombuffer(examples["labels"][i].as_buffer(), bool) for i in order]
        model = lstm.fit(
            [flat.reshape(-1, _N_INPUTS) for flat in vectors],
            labels,
            n_epochs=n_epochs,
            disturb=_apply_word_dropout,
        )
        return pa.table(
            {
                "shape": [list(param.shape) for param in model],
                "values": [param.ravel() for param in model],
            }
        )

    examples = seeded.mapInArrow(
        build_examples, "seed long, vectors binary, labels binary"
    ).filter(length("labels") > 0)
    params = (
        examples.groupBy(lit("all"))
        .applyInArrow(fit, "shape array<long>, values array<float>")
        .collect()
    )
    return lstm.BiLstm(
        *(np.array(values, np.float32).reshape(shape) for shape, values in params)
    )


def label_blocks(labeller: lstm.BiLstm, html: Column) -> Column:
    """Return all blocks of a page in order, each with its ``text`` and a main text ``score`` between 0 and 1.

    A null or empty page has no blocks. Malformed markup is parsed leniently, as in a browser, and invalid UTF-8 is
    replaced with U+FFFD. Scores depend only on the page's own HTML, so duplicate rows get identical results.
    """

    @arrow_udf("array<struct<text: string, score: double>>")
    def label(htmls: pa.Array) -> pa.Array:
        labelled = [pa.array([], _LABELLED_BLOCKS_TYPE)]
        for batch in split_batches_by_size(
            [pa.record_batch({"text": htmls})], _BATCH_BYTES
        ):
            pages = [parse_blocks(text) for text in to_strings(batch["text"])]
            scores = (
                (0.5 + 0.5 * np.tanh(logits / 2)).tolist()
                for logits in labeller.logits(extract_block_features(pages))
            )
            texts = ([block.text for block in page.blocks] for page in pages)
            labelled.append(
                pa.array(
                    list(map(list, map(zip, texts, scores))), _LABELLED_BLOCKS_TYPE
                )
            )
        return pa.concat_arrays(labelled)

    return label(html.cast("string"))


def extract_main_text(
    labeller: lstm.BiLstm, html: Column, min_score: float = 0.5
) -> Column:
    """Join the blocks scoring at least ``min_score`` with blank lines, or return an empty string if none qualify."""
    main_blocks = F.filter(
        label_blocks(labeller, html), lambda block: block["score"] >= min_score
    )
    return array_join(main_blocks["text"], "\n\n")


def extract_block_features(pages: Sequence[BlockPage]) -> list[np.ndarray]:
    """Return a feature matrix per page, with one row of tag path, numeric and hashed word features per block."""
    blocks = [block for page in pages for block in page.blocks]
    paths = np.array([_path_bits(block.element) for block in blocks], np.int64).reshape(
        -1, len(_PATH_WIDTHS)
    )
    path_features = [
        paths[:, [i]] >> np.arange(width) & 1 for i, width in enumerate(_PATH_WIDTHS)
    ]
    numeric_features = np.array(
        [row for page in pages for row in _numeric_features(page)], np.float32
    ).reshape(-1, _N_NUMERIC_FEATURES)
    word_features = _hashed_word_features([block.text for block in blocks])
    vectors = np.concatenate(
        [*path_features, numeric_features, word_features], axis=1, dtype=np.float32
    )
    return np.split(vectors, np.cumsum([len(page.blocks) for page in pages])[:-1])


def _path_bits(element: Element) -> tuple[int, ...]:
    return (
        element.tags,
        TAG_BITS[(element.block or element).tag],
        element.roles,
        element.inner_roles,
    )


def _hashed_word_features(texts: list[str]) -> np.ndarray:
    """Return hashed bag-of-words vectors, L2-normalized so that long blocks do not outweigh short ones."""
    words = Words.of(
        [text.lower().encode(errors="replace") for text in texts], ALPHANUMERIC
    )
    n_words = np.diff(words.firsts)
    indices = np.repeat(np.arange(len(texts)) << WORD_BITS, n_words) + (
        words.hashes() >> 64 - WORD_BITS
    ).astype(np.int64)
    indices, counts = np.unique(indices, return_counts=True)
    vectors = np.zeros((len(texts), 1 << WORD_BITS), np.float32)
    vectors.flat[indices] = np.sqrt(counts / n_words[indices >> WORD_BITS])
    return vectors


def _numeric_features(page: BlockPage) -> Iterator[tuple[float, ...]]:
    """Yield features for each block's text, its ancestor elements and its depth relative to adjacent blocks."""
    containers = [block.element.block or block.element for block in page.blocks]
    parents = [container.parent or container for container in containers]
    n_chars = sum(len(block.text) for block in page.blocks)
    prose_chars = Counter()
    for block, parent in zip(page.blocks, parents, strict=True):
        if not block.element.roles & _BOILERPLATE_MASK:
            prose_chars[parent] += len(block.text) - block.n_linked
    max_prose_chars = max([1, *prose_chars.values()])
    next_min_depths = [*(block.valley for block in page.blocks[1:]), 0]
    for (text, n_linked, element, min_depth), parent, next_min_depth in zip(
        page.blocks, parents, next_min_depths, strict=False
    ):
        role_element = element if element.is_marked else element.marked
        yield (
            min(log1p(len(text)) / 6, 1.2),
            n_linked / len(text),
            text[-1] in ".!?",
            len(text) > 3 and text[:40] in page.title[:400],
            min(element.depth, 8) / 8,
            min(element.depth - min_depth, 4) / 2,
            min(element.depth - next_min_depth, 4) / 2,
            parent.n_chars / n_chars,
            parent.n_linked / max(parent.n_chars, 1),
            prose_chars[parent] / max_prose_chars,
            parent.holds_headline,
            bool(element.roles & _BOILERPLATE_MASK),
            bool(element.inner_roles & _BOILERPLATE_MASK),
            role_element.n_chars / n_chars if role_element else 0,
            bool(
                role_element
                and role_element.holds_headline
                and 2 * role_element.n_chars > n_chars
            ),
        )


def _weak_label_page(html: str, max_blocks: int) -> tuple[BlockPage, list[bool]]:
    """Parse a page and derive labels from its markup. Return an empty page if it has no main text or too many blocks."""

    def is_main(element: Element) -> bool:
        return (
            bool(element.tags & TAG_BITS["article"])
            and not element.roles & _BOILERPLATE_MASK
        )

    page = parse_blocks(html)
    labels = [is_main(block.element) for block in page.blocks]
    return (
        (page, labels)
        if any(labels) and len(labels) <= max_blocks
        else (BlockPage("", []), [])
    )


def _synthesize_page(html: str, seed: int) -> tuple[BlockPage, list[bool]]:
    words = (
        " ".join(block.text for block in parse_blocks(html).blocks)
        .replace(MAIN_MARK, "")
        .split()
    )
    title, blocks = parse_blocks(RandomLayout(words, seed).page())
    unmarked = [
        block._replace(text=block.text.removeprefix(MAIN_MARK)) for block in blocks
    ]
    return BlockPage(title, unmarked), [
        block.text.startswith(MAIN_MARK) for block in blocks
    ]


def _quantize_vectors(vectors: np.ndarray) -> bytes:
    return np.rint(vectors * _QUANTIZATION_SCALE).astype(np.uint8).tobytes()


def _apply_word_dropout(packed: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Dequantize an example and zero the word features of about half its blocks to avoid overfitting to vocabulary."""
    vectors = packed / np.float32(_QUANTIZATION_SCALE)
    vectors[random.random(len(vectors)) < 0.5, -(1 << WORD_BITS) :] = 0
    return vectors
