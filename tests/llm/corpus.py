"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from answerloom.session import create_local_dataframe
from tests.support import TRICKY_TEXTS

EDGE_CASE_TEXTS = [None, "", " \t\n", *TRICKY_TEXTS]
# Names that collide with the operators' internal columns.
CLASHING_NAMES = "id size score row cut cuts bucket block cell vector component_id n_tokens sections a.b".split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_clashing_columns(
        create_local_dataframe(spark, rows, schema)
    ).repartition(3)


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefgh\N{LATIN SMALL LETTER E WITH ACUTE}", k=7))
        for _ in range(n_words)
    ]


def random_sentences(rng: random.Random, n_sentences: int, n_words: int = 12) -> str:
    return " ".join(
        " ".join(random_words(rng, n_words)).capitalize() + "."
        for _ in range(n_sentences)
    )


def smallest_reachable(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node_id: {node_id} for node_id in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node_id: min(component) for node_id, component in components.items()}
