"""Weighted source mixing by pivotal sampling (dependent rounding), using only built-in DataFrame functions.

All documents in a source have the same expected number of copies, such as 1.4, set by the source's target. The integer
part is guaranteed. The fractional parts are rounded in pairs: as much mass (expected word count) as possible moves from
one document to the other, in a random direction chosen to preserve both expectations. This finalizes one of the two
and conserves the total mass. The undecided one is paired with the next, first within a small node and then up a
reduction tree. As a result, a source of any size is within half a document of its target, and no task needs more than
one node at a time.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from answerloom.columns import column
from answerloom.functions.expressions import constant, let
from answerloom.llm.identity import row_as_struct
from answerloom.operators.lookup import join_lookup, join_null_safe
from answerloom.operators.numbering import number_rows
from answerloom.session import create_local_dataframe
from answerloom.storage.scratch import materialize, materialize_measured

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]

_DOCUMENT_KEY_COLUMNS = ["doc_id", "source", "text_hash"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = 64,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``, the sampled word count
    ``taken``, ``n_copies``, ``source``, ``text_hash`` and ``n_rows``. The budget, ``share`` of the total word count, is
    split across sources by ``weights``: either a mapping, where missing sources default to 0, or a sequence assigned
    round-robin to sources in code point order. Each target is capped at ``max_copies`` times the source's size, and
    the excess is redistributed to the other sources by weight.

    The result depends only on the rows and ``seed``. Sampling is unbiased, except for the last undecided document of
    each source, which is rounded to the nearest count (ties round down). Null is treated as a separate source and sorts
    last. A null or empty text has size 0 and gets only the integer part of its expected copies. Rows with the same id
    (including null), source and text are sampled as a unit and reported once, with their count in ``n_rows``.
    Empty input yields no rows, texts are never truncated, and other columns are ignored.
    """
    if fan_in < 2 or share < 0 or max_copies < 1:
        raise ValueError(
            "fan_in must be at least 2, share at least 0 and max_copies at least 1"
        )
    word_count = coalesce(
        regexp_count(column(text_column).cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    doc_sizes = docs.select(
        *_document_key(id_column, source_column, text_column), word_count.alias("size")
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(*_DOCUMENT_KEY_COLUMNS, "size").agg(
            F.count("*").alias("n_rows")
        ),
        "sizes",
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size"),
        ceil(F.count("*") / fan_in).alias("n_leaves"),
    )
    sources, metrics = materialize_measured(
        sources,
        "sources",
        n_sources=F.count("*"),
        n_words=F.sum("source_size"),
        most_leaves=F.max("n_leaves"),
    )
    weighted = materialize(
        _with_weights(sources, weights, metrics["n_sources"]), "weights"
    )
    targets = _with_targets(weighted, share * (metrics["n_words"] or 0), max_copies)

    expected_copies = coalesce(try_divide("target", "source_size"), lit(0.0))
    capacity = (col("size") * col("n_rows")).cast("double")
    candidates = join_lookup(doc_sizes, targets, ["source"]).select(
        "source",
        pmod(xxhash64(lit(seed), *_DOCUMENT_KEY_COLUMNS), "n_leaves").alias("node"),
        capacity.alias("capacity"),
        struct(
            *doc_sizes.columns,
            "source_size",
            "target",
            floor(expected_copies).alias("whole"),
        ).alias("document"),
        ((expected_copies - floor(expected_copies)) * capacity).alias("mass"),
    )
    n_copies = col("document.whole") + (col("mass") * 2 > col("capacity")).cast("long")
    rounded = _tree_pivotal_sample(
        candidates, metrics["most_leaves"] or 1, fan_in, seed
    )
    plan = rounded.select("document.*", n_copies.alias("n_copies"))
    sampled_words = (col("n_copies") * col("size") * col("n_rows")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "n_copies",
        "source",
        "text_hash",
        "n_rows",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    **options,
) -> DataFrame:
    """Return the mixed dataset, with each row repeated as specified by :func:`plan_mix` and all columns unchanged."""
    plan = plan_mix(
        docs,
        weights,
        id_column=id_column,
        text_column=text_column,
        source_column=source_column,
        **options,
    )
    keyed = docs.select(
        *_document_key(id_column, source_column, text_column), row_as_struct(docs)
    )
    sampled = join_null_safe(
        keyed,
        plan.filter(col("n_copies") > 0).select(*_DOCUMENT_KEY_COLUMNS, "n_copies"),
        _DOCUMENT_KEY_COLUMNS,
        "inner",
    )
    return sampled.select("row", explode(sequence(lit(1), "n_copies"))).select("row.*")


def _document_key(id_column: str, source_column: str, text_column: str) -> list[Column]:
    values = (
        column(id_column),
        column(source_column).cast("string"),
        xxhash64(column(text_column)),
    )
    return [
        value.alias(name)
        for name, value in zip(_DOCUMENT_KEY_COLUMNS, values, strict=True)
    ]


def _with_weights(sources: DataFrame, weights: Weights, n_sources: int) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("there must be weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_lookup = create_local_dataframe(
            sources.sparkSession,
            zip(weights, values, strict=True),
            "source string, weight double",
        )
        return join_null_safe(sources, weight_lookup, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    flagged = sources.withColumn("unnamed", isnull("source"))
    numbered = number_rows(flagged, ["unnamed", "source"], "place", n_rows=n_sources)
    weight = get(
        constant(values, "array<double>"), (col("place") % len(values)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess of capped sources to the rest (water-filling)."""
    cap = (col("source_size") * max_copies).cast("double")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap < weight * words_per_weight
        totals = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = totals.first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _tree_pivotal_sample(
    candidates: DataFrame, most_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return every candidate with its final ``mass``, which is 0 or its ``capacity`` for all but one per source."""
    finalized = []
    for level in count():
        uniform_draw = shiftrightunsigned(
            xxhash64(lit(seed), lit(level), "document"), 11
        ) / float(1 << 53)
        # Pair the largest candidates first so that they have the most chances to be finalized.
        sorted_candidates = sort_array(
            collect_list(
                struct("capacity", "document", "mass", uniform_draw.alias("coin"))
            ),
            asc=False,
        )
        nodes = candidates.groupBy("source", "node").agg(
            sorted_candidates.alias("field")
        )
        initial_state = struct(
            get("field", 0).alias("open"), F.slice("field", 1, 0).alias("settled")
        )
        final_state = aggregate(
            F.slice("field", 2, size("field")), initial_state, _pivotal_step
        )
        nodes = materialize(
            nodes.select("source", "node", final_state.alias("played")), "duels"
        )
        finalized.append(nodes.select(inline("played.settled")))
        if fan_in**level >= most_leaves:
            return reduce(
                DataFrame.unionByName, finalized, nodes.select("played.open.*")
            )
        candidates = nodes.select(
            "source", floor(col("node") / fan_in).alias("node"), "played.open.*"
        )


def _pivotal_step(state: Column, challenger: Column) -> Column:
    """Move mass between the pivot and the next candidate until one reaches 0 or capacity, preserving expectations."""
    pivot = state["open"]
    total_mass = pivot["mass"] + challenger["mass"]
    max_mass = least(pivot["capacity"], total_mass)
    min_mass = greatest(total_mass - challenger["capacity"], lit(0.0))
    pivot_gains = challenger["coin"] * (max_mass - min_mass) < pivot["mass"] - min_mass

    def finalize(candidate: Column, mass: Column, next_pivot: Column) -> Column:
        finalized = array_append(state["settled"], candidate.withField("mass", mass))
        return struct(
            next_pivot.withField("mass", total_mass - mass).alias("open"),
            finalized.alias("settled"),
        )

    def transfer_mass(pair: Column) -> Column:
        recipient, donor = pair[0], pair[1]
        reaches_capacity = total_mass >= recipient["capacity"]
        return when(
            reaches_capacity, finalize(recipient, recipient["capacity"], donor)
        ).otherwise(finalize(donor, lit(0.0), recipient))

    return let(
        when(pivot_gains, array(pivot, challenger)).otherwise(array(challenger, pivot)),
        transfer_mass,
    )
