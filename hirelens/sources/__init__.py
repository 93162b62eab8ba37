"""Loaders and sinks: typed Parquet and CSV reads, raw text reads in file order, JSON Lines
output, published model layers and the shared output folder."""

from hirelens.sources.files import (
    check_stored_types,
    load_csv_inferred,
    load_csv_raw,
    load_csv_typed,
    read_table,
    table_path,
    write_json,
)
from hirelens.sources.layers import publish_layers, publish_views, with_descriptions
from hirelens.sources.outputs import JobOutputs
from hirelens.sources.shared import code_signature, job_folder, run_folder, shared_folder

__all__ = [
    "JobOutputs",
    "check_stored_types",
    "code_signature",
    "job_folder",
    "run_folder",
    "load_csv_inferred",
    "load_csv_raw",
    "load_csv_typed",
    "publish_layers",
    "publish_views",
    "read_table",
    "shared_folder",
    "table_path",
    "with_descriptions",
    "write_json",
]
