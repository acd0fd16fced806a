"""Checkpoint long-running pipeline stages so an interrupted job can resume after the last completed stage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.folders import Folder


class StageStore:
    """A checkpoint directory holding each stage's Parquet output. Not safe for concurrent jobs.

    Each stage attempt writes to its own subdirectory. A commit record, written last, identifies the successful
    attempt and its input, so partial output is never read and no cleanup is required.

    Args:
        source: Identifier of the first stage's input, whose content must not change between attempts.
    """

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._latest = source

    def advance(self, stage_name: str, run_stage: Callable[[], DataFrame]) -> DataFrame:
        """Return the next stage's output, running the stage only if it has no checkpoint.

        Raises:
            ValueError: If the existing checkpoint was built from a different input.
        """
        if not self._folder.exists(f"{stage_name}.json"):
            attempt_dir = f"{stage_name}-{uuid.uuid4().hex}"
            run_stage().write.parquet(f"{self._folder.path}/{attempt_dir}")
            self._folder.publish_text(
                f"{stage_name}.json",
                json.dumps({"input": self._latest, "result": attempt_dir}),
            )
        commit_record = json.loads(self._folder.read_text(f"{stage_name}.json"))
        if commit_record["input"] != self._latest:
            raise ValueError(
                f"{self._folder.path} holds {stage_name} of {commit_record['input']}, not of {self._latest}"
            )
        self._latest = commit_record["result"]
        return self._spark.read.parquet(f"{self._folder.path}/{self._latest}")
