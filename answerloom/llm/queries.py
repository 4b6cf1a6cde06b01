"""Predefined jobs that run the corpus operators on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, when

from answerloom.llm import bpe
from answerloom.llm.embedding_dedup import cluster_embeddings
from answerloom.llm.jaccard import cluster_by_jaccard
from answerloom.llm.licenses import scan_licenses
from answerloom.llm.main_text import extract_main_text, train_block_labeller
from answerloom.llm.mixing import plan_mix
from answerloom.llm.quality import train_quality_model
from answerloom.llm.repeated_spans import REMOVED_SPANS, remove_repeated_spans
from answerloom.llm.token_alignment import align_tokens
from answerloom.llm.token_counts import SENTENCE_ENDS, count_tokens
from answerloom.llm.tokenizer_pair import TokenizerPair
from answerloom.llm.top_k import top_k_search
from answerloom.queries.common import read_table
from answerloom.session import task_slots

RANK_FILE = "byte_bpe_50k.tiktoken"
ALIGNED_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (1, 2, 3)


def load_default_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the 50,000-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.load_ranks(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def load_default_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the byte-level and SentencePiece tokenizers from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return TokenizerPair.load(
        *(
            Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
            for name in ALIGNED_FILES
        )
    )


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure accuracy."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def quality_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Eagerly train a model on the labels in ``data_dir`` that are not held out, and return its score for ``text``."""
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return model.score(spark, col("text"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document, with their coverage and spans."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[place:place + 4], ' ') FOR place IN range(1, greatest(len(words) - 3, 2))]) AS shingle
  FROM worded WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
  SELECT a.doc_id, b.doc_id AS partner, count(*) AS n_common
  FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
  SELECT common.doc_id, partner
  FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = partner
  WHERE 100 * n_common >= 80 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = other
)
SELECT doc_id, n_shingles, (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
  (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        quality_score(spark, docs, data_dir).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans that occur earlier in the corpus, and return each document with its removed byte ranges."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_removed = aggregate(
        REMOVED_SPANS, lit(0), lambda total, span: total + span["end"] - span["start"]
    )
    deduplicated = remove_repeated_spans(docs, name_rules=True)
    return deduplicated.select(
        "doc_id", "text", n_removed.alias("n_removed_bytes"), REMOVED_SPANS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each document to include in a data mix whose source weights cycle through 1, 2, 3."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).drop(
        "text_hash", "n_rows"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by integer inner product for each vector whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_search(embeddings.filter(col("vec_id") % 100 == 0), embeddings, 10)


BEST_INNER_PRODUCTS_SQL = """
WITH integers AS (
  SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
  FROM integers q JOIN integers c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity threshold of 0.93."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), 0.93)


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document, in total and per sentence."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_default_ranks(), SENTENCE_ENDS
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), load_default_ranks(), round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the output of two tokenizers for each document, and score the alignment links by corpus frequency."""
    docs = read_table(spark, data_dir, "documents")
    # Encoding costs far more than a shuffle, so repartition first if there are too few partitions to use all cores.
    if docs.rdd.getNumPartitions() < task_slots(spark):
        docs = docs.repartition(task_slots(spark))
    alignment = align_tokens(docs, load_default_tokenizer_pair())
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    group_summaries = (
        alignment.groups().withColumn("groups_sha256", digest).drop("groups")
    )
    return group_summaries.join(
        alignment.link_scores().hint("merge"), "row_key"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a block labeller trained eagerly on a sample of the same pages."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select(
        "page_id",
        "url",
        extract_main_text(train_block_labeller(pages), col("html")).alias("text"),
    )
    return articles.withColumn("n_chars", length("text").cast("long"))
