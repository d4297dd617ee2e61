"""Intermediate tables written to the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revsift.session import checkpoint_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet beside the session's checkpoints and read back.

    Later steps then start from files, so a lost executor costs one task and
    not the whole chain, and a table used twice is computed once.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
