"""The shared folder where jobs keep their outputs and state.

Jobs write under the folder named by ``spark.checkpoint.dir``, which a cluster sets to
storage every executor and the driver can reach. Nothing is written to a machine-local
temporary folder unless the session runs in local mode and names no folder at all.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_ROOT = "hirelens"


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, or else its context's checkpoint folder.

    When neither is set, a local-mode session gets a new temporary folder, which holds until its
    context ends; any other session must name one, since executors cannot share a local folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="hirelens-"))
        folder = context.getCheckpointDir()
    return folder


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over the input folder ``source``.

    The same job over the same address, as given, reuses its folder, which is what lets an upsert skip
    files already applied and a stream resume after a restart.
    """
    key = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), _ROOT, job, key)


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """A new folder for one run of ``job``, so that results of earlier runs can still be read."""
    return os.path.join(job_folder(spark, job, source), f"run-{uuid.uuid4().hex[:12]}")


def code_signature(*modules) -> str:
    """A short signature of the source code of ``modules``.

    State kept by a job is keyed by it, so state written by an earlier version of the
    job's rules is never mixed with rows cleaned by the current ones.
    """
    import inspect

    import hirelens

    try:
        text = "".join(inspect.getsource(m) for m in modules)
    except (OSError, TypeError):
        # Deployed without source files: fall back to the package version.
        text = hirelens.__version__
    return hashlib.sha1(text.encode()).hexdigest()[:10]
