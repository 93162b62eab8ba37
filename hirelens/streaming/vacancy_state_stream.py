"""The current-state vacancy table kept from arriving export files.

Each micro-batch only adds the clean rows of its files; the row that holds for a vacancy is
picked when the table is read. So a late file, a file in several pieces and a file delivered
again all give the table that a batch run over the same files gives.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelens.plans.current_state import current_rows
from hirelens.plans.export_store import ExportStore
from hirelens.streaming import quality_gate_stream

#: The cleaning stream without its published files; see ``quality_gate_stream.start``.
start = partial(quality_gate_stream.start, publish=False)


def current_table(spark: SparkSession, state_folder: str) -> DataFrame:
    """One row per vacancy id: the clean row of the last file by name that has one."""
    return current_rows(ExportStore(spark, state_folder))
