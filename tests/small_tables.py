"""Small synthetic test tables containing nulls, duplicates and edge-case values."""

import random
from datetime import datetime
from pathlib import Path

from pyspark.sql import SparkSession

from answerloom.session import create_local_dataframe
from tests.support import TRICKY_TEXTS

TEXTS = [None, "", *TRICKY_TEXTS, *["the frequent text"] * 15]
WORDS = ["plain", "text", "none", "break", "rowless"]

# Table name -> (ID column, {column DDL: candidate values} for the remaining columns).
TABLES = {
    "hub_records": (
        "record_id",
        {
            "dataset_name string": ["big"] * 20 + ["small"],
            "instruction string": TEXTS,
            "label string": [None, "", "topic"],
        },
    ),
    "parquet_rows": (
        "row_id",
        {
            "prompt string": [None, "", " own "],
            "text string": TEXTS,
            "label bigint": [None, -1, 2**53 + 1],
            "score double": [
                None,
                -0.0,
                1e7,
                1e16,
                1.5e-5,
                float("nan"),
                float("-inf"),
            ],
            "verified boolean": [None, True, False],
            "created_at timestamp_ntz": [
                None,
                datetime(2025, 3, 1),
                datetime(1969, 12, 31, 23, 59, 59, 1),
            ],
            "tags array<string>": [None, [], [None], ['a"b', "a,\n"]],
            "origin struct<site: string, votes: bigint>": [
                None,
                {},
                {"site": "", "votes": 1},
            ],
        },
    ),
    "saved_outputs": (
        "saved_id",
        {
            "experiment_name string": ["run", "Run"],
            "output_format string": ["json", "csv", "tsv"],
            "generated_response string": TEXTS,
            "prompt string": TEXTS,
        },
    ),
}


def write_small_tables(spark: SparkSession, output_dir: Path) -> str:
    rng = random.Random(0)
    for name, (id_column, columns) in TABLES.items():
        rows = [(id_**5, *map(rng.choice, columns.values())) for id_ in range(-20, 130)]
        ddl = ", ".join([f"{id_column} bigint", *columns])
        create_local_dataframe(spark, rows, ddl).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    bigrams = [
        (token, next_token)
        for token in ["<unk>", *WORDS[:-1]]
        for next_token in ["</s>", *WORDS]
    ]
    weights = [(*bigram, float(rng.randrange(3))) for bigram in bigrams]
    weights_df = create_local_dataframe(
        spark, weights, "token string, next_token string, logit double"
    )
    weights_df.write.parquet(str(output_dir / "model_weights.parquet"))
    return str(output_dir)
