"""Continuous scoring of live game messages with a fitted winner model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gamestream.operators.model import score
from gamestream.operators.records import LIVE_TOPIC, decode_live
from gamestream.sources.sinks import write_batch

SCORED_COLUMNS = ["offset", "id", "speed", "white", "black", "white_rating", "black_rating", "prediction", "predicted_winner"]


def live_scoring(messages: DataFrame, fitted: PipelineModel, index_path: str, checkpoint: str) -> DataStreamWriter:
    """Decode each real_time message, score it and append the prediction to the live index.

    A one-vs-rest model cannot transform a streaming DataFrame, so each
    micro-batch is scored as a batch; the batch replaces its own partition of
    the index, so a retried batch is not appended twice.
    """
    live = decode_live(messages.where(F.col("topic") == LIVE_TOPIC)).drop("status")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(score(fitted, batch).select(*SCORED_COLUMNS), index_path, batch_id)

    return live.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
