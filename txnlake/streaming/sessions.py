"""Customer sessions kept up to date while transactions stream in, however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.sessions import IDLE_MICROS, session_pieces, sessions
from .common import EPOCH, read_epochs, run, with_trigger, write_epoch


def customer_sessions_stream(fact_rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True,
                             idle_micros: int = IDLE_MICROS) -> StreamingQuery:
    """Store the sessions of the customers that each micro-batch touches; read them with ``read_sessions``.

    The summed pieces of all micro-batches lie beside the checkpoint.  A touched customer's sessions are made anew
    from its pieces, so a late row can extend a session or join two.  A micro-batch that is replayed after a
    failure replaces what it left."""
    pieces_dir = f"{checkpoint_dir}/pieces"

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(session_pieces(batch, idle_micros), pieces_dir, epoch_id)
        stored = read_epochs(batch.sparkSession, pieces_dir).where(F.col(EPOCH) <= epoch_id)
        touched = stored.where(F.col(EPOCH) == epoch_id).select("customer_id").distinct()
        write_epoch(sessions(stored.join(touched, "customer_id", "left_semi"), idle_micros), table_dir, epoch_id)

    writer = with_trigger(fact_rows.writeStream.option("checkpointLocation", checkpoint_dir), available_now)
    return run(writer.foreachBatch(write).start(), available_now)


def read_sessions(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The stored sessions: each customer's from the last micro-batch that touched it.  None before the first."""
    log = read_epochs(spark, table_dir)
    if log is None:
        return None
    latest = log.groupBy("customer_id").agg(F.max(EPOCH).alias(EPOCH))
    return log.join(latest, ["customer_id", EPOCH]).drop(EPOCH)
