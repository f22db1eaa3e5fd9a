"""Where jobs keep the tables and checkpoints they write.

Jobs that write (layer refreshes, intake batches, streams) work under the
shared folder the cluster names in `spark.checkpoint.dir`, so that every
executor sees the same files and a lost executor loses nothing.  Each run takes
a fresh sub-folder of its own.
"""

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; fails when the session names none.

    It is `spark.checkpoint.dir`, or else the folder given to `SparkContext.setCheckpointDir`.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the driver and all executors")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_folder(spark)}/bloomhouse/{purpose}-{uuid.uuid4().hex[:12]}"
