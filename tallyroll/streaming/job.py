"""Base class for streaming jobs with a file source, a checkpoint, and idempotent writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyroll.rules import DEFAULT_RULES, Rules
from tallyroll.sources.tables import stream_table
from tallyroll.storage.files import require_private
from tallyroll.storage.scratch import create_scratch_folder, scratch_scope


class StreamJob(ABC):
    """A streaming job over one input table, with its results and checkpoint stored under `root`.

    On restart, Spark reprocesses the unfinished micro-batch. Jobs therefore upsert absolute values rather than
    increments, which makes applying a batch idempotent.
    """

    input_table: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
        require_private(spark, root)
        self.spark = spark
        self.root = root
        self.checkpoint = f"{root}/checkpoint"
        self.rules = rules

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Define the job's Structured Streaming transformations, including any stateful operators."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from `transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's stored result as of the last completed micro-batch."""

    def start(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every `interval`, or if unset, process the available data and stop."""
        stream_df = self.transform(
            stream_table(self.spark, landing_dir, self.input_table, max_files)
        )
        return (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._on_batch)
            .start()
        )

    @scratch_scope()
    def replay(self, df: DataFrame, order_col: Column, batches: int = 3) -> DataFrame:
        """Replay a static table through the job in roughly equal batches and return the result.

        Use this to backfill a new job. `order_col` is a non-null numeric column that defines the arrival order.
        The query is stopped and resumed between batches, as it would be under a scheduler.
        """
        landing_dir = create_scratch_folder(self.spark)
        order_col = order_col.cast("double")
        quantiles = [i / batches for i in range(1, batches)]
        boundaries = (
            df.select(order_col.alias("arrival")).approxQuantile(
                "arrival", quantiles, 0.01
            )
            if quantiles
            else []
        )
        for low, high in pairwise(
            [float("-inf"), *sorted(set(boundaries)), float("inf")]
        ):
            df.where((order_col > F.lit(low)) & (order_col <= F.lit(high))).write.mode(
                "append"
            ).parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.result()

    def stored(self, batch_df: DataFrame, folder: str | None = None) -> DataFrame:
        """Materialize a micro-batch for reuse by writing it to `folder`, or by default to a scratch folder.

        It is read back in the job's own session because a stateful stream's session disables adaptive query execution.
        """
        path = f"{folder or create_scratch_folder(self.spark)}/batch"
        batch_df.write.parquet(path)
        return self.spark.read.schema(batch_df.schema).parquet(path)

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_id)
