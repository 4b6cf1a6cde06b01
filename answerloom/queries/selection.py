"""Select rows for generation by capping, sampling and deduplicating, and estimate the resulting workload."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number

from answerloom.columns import ROW_ORDER
from answerloom.functions.tokens import count_words
from answerloom.operators.dedup import deduplicate
from answerloom.operators.numbering import hash_ranges, number_rows
from answerloom.operators.prompts import render_prompt
from answerloom.operators.sampling import (
    CAP_SALT,
    sample_per_group,
    sample_unkeyed_rows,
    sample_rows,
    sample_until_distinct,
)
from answerloom.plans.sweeps import sweep_seeds
from answerloom.presets import STANDARD_TEMPLATE
from answerloom.queries import sql
from answerloom.queries.common import (
    instructions_source,
    read_table,
    ceil_fraction,
    table_source,
)
from answerloom.reports.sources import (
    duplicate_report,
    estimate_calls,
    profile_prompt_lengths,
)
from answerloom.sources.hub import SPLIT_KEY_COLUMNS

SEED = 42
MAX_SAMPLES = 1000


def cap_each_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap each hub split at 1000 rows using deterministic sampling.

    ``row_no`` follows the sample order in splits that exceeded the cap, and the source order in all others.
    """
    df = table_source(
        spark, data_dir, "hub_records", *SPLIT_KEY_COLUMNS, "instruction"
    ).rows
    capped_df = sample_per_group(df, SPLIT_KEY_COLUMNS, MAX_SAMPLES, CAP_SALT)
    # The cap bounds the size of each window partition, so a single task can number it.
    row_no = (
        row_number().over(Window.partitionBy(*SPLIT_KEY_COLUMNS).orderBy(ROW_ORDER)) - 1
    ).cast("bigint")
    return capped_df.select(
        "record_id", *SPLIT_KEY_COLUMNS, "instruction", row_no.alias("row_no")
    )


CAPPED_SPLITS_SQL = """
WITH keyed AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY dataset_name, subset_name, split_name) > 1000
                   THEN md5('src:42:' || record_id) END AS k
    FROM hub_records
)
SELECT record_id, dataset_name, subset_name, split_name, instruction,
       row_number() OVER (PARTITION BY dataset_name, subset_name, split_name ORDER BY k, record_id) - 1 AS row_no
FROM keyed QUALIFY row_no < 1000
"""


def sample_exact_large(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly half of the hub records with a fixed seed, and number them in sample order."""
    source = table_source(spark, data_dir, "hub_records", "instruction", "context")
    n_rows = source.count()
    sample_size = ceil_fraction(n_rows, 1, 2)
    ranges = hash_ranges(spark, col(ROW_ORDER)) if sample_size < n_rows else None
    numbered_df = number_rows(
        sample_rows(source.rows, sample_size, SEED, n_rows),
        [ROW_ORDER, "record_id"],
        ranges=ranges,
    )
    return numbered_df.select("record_id", "row_no", "instruction", "context")


HALF_SAMPLE_SQL = """
SELECT record_id, row_number() OVER (ORDER BY md5('gen:42:' || record_id), record_id) - 1 AS row_no,
       instruction, context
FROM hub_records QUALIFY row_no < (count(*) OVER () + 1) // 2
"""


def sample_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample exactly 10% of a dataset that has no ID column and many duplicate rows."""
    df = read_table(spark, data_dir, "hub_records").select("instruction", "label")
    return sample_unkeyed_rows(df, ceil_fraction(df.count(), 1, 10), SEED)


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hub records by instruction, keeping all columns of the first record, and renumber the rows."""
    dedup_result = deduplicate(
        read_table(spark, data_dir, "hub_records"), ["instruction"], "record_id"
    )
    return number_rows(dedup_result.rows, ["record_id"], n_rows=dedup_result.n_after)


FIRST_RECORDS_SQL = f"""
SELECT * EXCLUDE (prompt), row_number() OVER (ORDER BY record_id) - 1 AS row_no FROM {sql.first_instructions()}
"""


def dedup_whole_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the Parquet rows on all data columns, including nested ones, keeping the first by ``row_id``."""
    return deduplicate(
        read_table(spark, data_dir, "parquet_rows"), order_by="row_id"
    ).rows


DISTINCT_ROWS_SQL = """
SELECT * FROM parquet_rows
QUALIFY row_number() OVER (
    PARTITION BY prompt, text, label, score + 0.0, verified, created_at, tags, origin, origin IS NULL ORDER BY row_id
) = 1
"""


def report_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each duplicated instruction, the record that deduplication would keep, and the model calls saved."""
    report_df = duplicate_report(
        read_table(spark, data_dir, "hub_records"),
        "instruction",
        "record_id",
        SPLIT_KEY_COLUMNS,
    )
    return report_df.withColumnsRenamed(
        {"kept_id": "kept_record_id", "n_places": "n_splits"}
    )


DUPLICATE_TEXTS_SQL = """
SELECT min(record_id) AS kept_record_id, instruction, count(*) AS n_rows, count(*) - 1 AS n_dropped,
       count(DISTINCT (dataset_name, subset_name, split_name)) AS n_splits
FROM hub_records GROUP BY instruction HAVING count(*) > 1
"""


def sweep_sample_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 50% cap and a 10% sample with three seeds, and report the overlap between the deduplicated runs."""
    source = instructions_source(spark, data_dir)
    n_rows = source.count()
    limits = ceil_fraction(n_rows, 1, 2), ceil_fraction(n_rows, 1, 10)
    runs_df = sweep_seeds(
        replace(source, n_rows=n_rows), "instruction", [42, 43, 44], *limits
    )
    return runs_df.select("seed", "record_id", "instruction", "n_runs")


SEED_SWEEP_SQL = """
WITH capped AS (
    SELECT record_id, instruction, count(*) OVER () AS n FROM hub_records
    QUALIFY row_number() OVER (ORDER BY md5('src:42:' || record_id)) <= (n + 1) // 2
),
sampled AS (
    SELECT *, md5('gen:' || seed || ':' || record_id) AS k FROM (SELECT *, unnest([42, 43, 44]) AS seed FROM capped)
    QUALIFY row_number() OVER (PARTITION BY seed ORDER BY k) <= (n + 9) // 10
),
kept AS (SELECT * FROM sampled QUALIFY row_number() OVER (PARTITION BY seed, instruction ORDER BY k) = 1)
SELECT seed, record_id, instruction, (count(*) OVER (PARTITION BY instruction))::INTEGER AS n_runs FROM kept
"""


def top_up_distinct_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sample size at which the distinct instruction count reaches a third of the source row count.

    Returns the deduplicated sample with each row's ``draw_no``, and the required sample size as ``num_samples``.
    """
    source = instructions_source(spark, data_dir)
    sample_df = sample_until_distinct(
        source.rows, "instruction", ceil_fraction(source.count(), 1, 3), SEED
    )
    return sample_df.select("record_id", "instruction", "draw_no", "num_samples")


TOPPED_UP_SAMPLE_SQL = """
WITH drawn AS (
    SELECT record_id, instruction, row_number() OVER (ORDER BY md5('gen:42:' || record_id)) AS draw_no,
           count(*) OVER () AS n
    FROM hub_records
),
firsts AS (SELECT * FROM drawn QUALIFY row_number() OVER (PARTITION BY instruction ORDER BY draw_no) = 1),
kept AS (SELECT * FROM firsts QUALIFY row_number() OVER (ORDER BY draw_no) <= (n + 2) // 3)
SELECT record_id, instruction, draw_no, max(draw_no) OVER () AS num_samples FROM kept
"""


def estimate_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate model calls and tokens after deduplication, per hub dataset and in total."""
    return estimate_calls(
        read_table(spark, data_dir, "hub_records"), "instruction", "dataset_name"
    )


def estimate_prompt_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile prompt lengths per hub dataset to help choose between 2048- and 4096-token context windows."""
    df = read_table(spark, data_dir, "hub_records")
    n_tokens = count_words(render_prompt(df, "instruction", STANDARD_TEMPLATE))
    return profile_prompt_lengths(df, n_tokens, "dataset_name", contexts=[2048, 4096])
