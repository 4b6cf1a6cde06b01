"""Shared column name constants and helpers for user-supplied column names.

Dataset column names are case-sensitive (``text`` vs. ``Text``), but Spark's are not. A colliding column gets a
numeric suffix in Spark and stores its original name in its metadata, which the text formats restore on write.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct
from pyspark.sql.types import StructField

PROMPT = "prompt"
RESPONSE = "generated_response"

# Helper columns that are carried through the pipeline and never saved.
ROW_ID = "__row_id"
ROW_ORDER = "__row_order"
DETAILS = "__details"
FAILURE = "__failure"
ABORT = "__abort"
BATCH = "__batch"
HELPER_COLUMNS = (ROW_ID, ROW_ORDER, DETAILS, FAILURE, ABORT, BATCH)

_ORIGINAL_NAME_KEY = "spelling"


class MissingColumnError(ValueError, KeyError):
    """Raised when a setting references a column that is not in the dataset."""

    def __init__(self, setting: str, name: str, available: Sequence[str]):
        super().__init__(
            f"{setting} is {name!r}, but the dataset only has the columns {list(available)}"
        )

    def __str__(self) -> str:
        return self.args[0]


def quoted(name: str) -> str:
    """Quote a name so Spark resolves it as one top-level column, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quoted(name))


def data_fields(df: DataFrame) -> list[StructField]:
    """Return the schema fields, excluding helper columns."""
    return [field for field in df.schema if field.name not in HELPER_COLUMNS]


def spelling(field: StructField) -> str:
    """Return the column's original name in the source files."""
    return field.metadata.get(_ORIGINAL_NAME_KEY, field.name)


def find_field(df: DataFrame, name: str, setting: str = "column") -> StructField:
    """Return the field whose original name is exactly ``name``. ``setting`` is the config key to report on error."""
    fields = data_fields(df)
    for field in fields:
        if spelling(field) == name:
            return field
    raise MissingColumnError(setting, name, [spelling(field) for field in fields])


def alias_with_unique_names(
    columns: dict[str, Column], taken: Iterable[str] = ()
) -> list[Column]:
    """Alias each column to its key, adding a numeric suffix to resolve case-insensitive name collisions.

    Lowercase names, including the prompt and response columns, take precedence and stay unchanged. Names in
    ``taken`` are already in use, so a column that matches one exactly keeps its suffix when saved.
    """
    taken = set(taken)
    reserved: dict[str, str | None] = {
        name: name for name in (PROMPT, RESPONSE, *columns) if name == name.lower()
    }
    reserved.update({name.lower(): None for name in taken})
    aliased = []
    for name, col in columns.items():
        alias, suffix = name, 0
        while reserved.setdefault(alias.lower(), name) != name:
            suffix += 1
            alias = f"{name}_{suffix}"
        store_original_name = alias != name and name not in taken
        aliased.append(
            col.alias(alias, metadata={_ORIGINAL_NAME_KEY: name})
            if store_original_name
            else col.alias(alias)
        )
    return aliased


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every filter that references it. Wrapping it in a
    generator (``explode``) prevents this.
    """
    return df.select("*", explode(array(value)).alias(name))


def with_detail(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a generation metadata field to the details struct, where it cannot collide with dataset columns."""
    details = (
        F.col(DETAILS).withField(name, value)
        if DETAILS in df.columns
        else struct(value.alias(name))
    )
    return df.withColumn(DETAILS, details)
