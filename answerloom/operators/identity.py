"""Row ids and ordering.

Sampling needs a stable id per row, and deduplication needs a row order. A distributed table has no
inherent row positions, so both are stored in helper columns: ``ROW_ID`` is a unique string, and
``ROW_ORDER`` is any sortable value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, struct

from answerloom.columns import ROW_ID, ROW_ORDER, column, find_field


def assign_row_ids(df: DataFrame, *ids: str | Column) -> DataFrame:
    """Derive ``ROW_ID`` and ``ROW_ORDER`` from columns that together form a unique key."""
    parts = [
        column(find_field(df, id_, "id column").name) if isinstance(id_, str) else id_
        for id_ in ids
    ]
    sort_key = (
        parts[0]
        if len(parts) == 1
        else struct(*(part.alias(f"part{i}") for i, part in enumerate(parts)))
    )
    return df.withColumns(
        {
            ROW_ID: concat_ws(":", *(part.cast("string") for part in parts)),
            ROW_ORDER: sort_key,
        }
    )
