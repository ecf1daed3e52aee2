"""Output locations for runs of the built-in queries."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from mirrorhouse.functions.times import run_stamp
from mirrorhouse.sinks.csv import CsvExport, export_csv
from mirrorhouse.workspace import new_folder_path

# Spark config key for the output directory of the built-in queries.
OUTPUT_DIR_SETTING = "spark.mirrorhouse.output.dir"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """The output directory and timestamp shared by all exports in a run."""

    folder: str
    stamp: str = field(default_factory=run_stamp)

    @classmethod
    def start(cls, spark: SparkSession, label: str) -> "Run":
        """Start a run in a new directory under ``OUTPUT_DIR_SETTING`` or the shared directory."""
        run = cls(
            new_folder_path(
                spark, label, parent=spark.conf.get(OUTPUT_DIR_SETTING, None)
            )
        )
        log.info("%s writes to %s", label, run.folder)
        return run

    def export(self, df: DataFrame, name: str) -> CsvExport:
        """Write ``df`` as ``{name}_{stamp}.csv`` in the run's output directory."""
        export = export_csv(df, self.folder, name, self.stamp)
        log.info("exported %s", export.path)
        return export
