"""Outputs of a job that is run again and again: one folder for each run, and which run holds."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


class JobOutputs:
    """The runs of one job under ``folder``.

    A run writes into a folder of its own. Once it has finished, releasing it makes all its outputs
    take the place of the earlier run's together; a stopped run is never seen. Files of earlier runs
    stay, so whoever still reads them isn't disturbed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def new_run(self) -> str:
        """A new folder for one run."""
        return os.path.join(self.folder, f"run-{uuid.uuid4().hex[:12]}")

    def _releases(self):
        return self.spark.read.schema("number long, run string").json(os.path.join(self.folder, "releases"))

    def _last(self):
        try:
            return self._releases().agg(F.max(F.struct("number", "run")).alias("last")).first().last
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def release(self, run: str) -> None:
        """Make ``run`` the one that holds."""
        last = self._last()
        row = (1 + last.number if last else 0, os.path.basename(run))
        released = self.spark.createDataFrame([row], "number long, run string").coalesce(1)
        released.write.mode("append").json(os.path.join(self.folder, "releases"))

    def released(self) -> str | None:
        """The folder of the run that holds, or None before the first."""
        last = self._last()
        return os.path.join(self.folder, last.run) if last else None
