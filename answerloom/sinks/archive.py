"""Write a DataFrame containing the records of many experiments to an output folder."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from answerloom.operators.salting import cluster_by, salt_count
from answerloom.session import map_concurrently
from answerloom.sinks.formats import FORMATS
from answerloom.sinks.outputs import OutputFolder, OutputSet

log = logging.getLogger(__name__)

_OUTPUT_KEY_COLUMNS = ("experiment_name", "output_format")


def restore_outputs(
    records_df: DataFrame, folder: OutputFolder, *, keep_unknown: bool = False
) -> list[OutputSet]:
    """Save each record under its ``experiment_name`` in its ``output_format``, with one Spark job per format.

    Outputs with an unknown format are rejected and listed in the ``refused_outputs`` report. If
    ``keep_unknown`` is set, they are restored as line-delimited files instead.
    """
    output_format = col("output_format")
    n_salts = salt_count(records_df, _OUTPUT_KEY_COLUMNS)

    def save_format(known_format: str) -> OutputSet:
        clustered_df = cluster_by(
            records_df.filter(output_format == known_format),
            _OUTPUT_KEY_COLUMNS,
            n_salts,
        )
        return folder.save_each(
            clustered_df.withColumn("__name", col("experiment_name")),
            "__name",
            known_format,
        )

    unknown_df = records_df.filter(~output_format.isin(*FORMATS))
    if keep_unknown:
        folder.save_foreign(unknown_df, *_OUTPUT_KEY_COLUMNS)
    elif (
        rejected := folder.reports.save(
            unknown_df.groupBy(*_OUTPUT_KEY_COLUMNS).count(), "refused_outputs"
        )
    ).n_rows:
        log.warning(
            "refused %d outputs of unknown formats; see %s",
            rejected.n_rows,
            rejected.path,
        )
    return map_concurrently(records_df.sparkSession, save_format, FORMATS)
