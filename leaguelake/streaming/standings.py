"""League tables kept current while match rows arrive as a stream.

The match stream is joined to the static seasons, competitions and teams (stream-static inner
joins, so dimension repeats multiply exactly as in the batch mart), unpivoted to one row per
side of each finished match, and aggregated per (season, team) in Spark's state store. The
state is small (one row per team and season) and checkpointed, so a restart resumes without
counting a row twice or losing one. After every micro-batch the complete counters are joined
to the static roster and ranked, and the whole table replaces the previous one in the sink,
which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import marts
from ..schemas import MATCHES
from ..sources.tables import LeagueTables


def read_match_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Match rows as a stream of Parquet files, with the declared schema. A trigger reads all files that
    have arrived, or at most `files_per_trigger`: the whole table is then ranked more often."""
    stream = spark.readStream.schema(MATCHES)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(path)


def start_stream_standings(
    matches_stream: DataFrame,
    static: LeagueTables,
    sink_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query; each micro-batch rewrites the full ranked table at `sink_path`."""
    streaming_tables = static.replace(matches=matches_stream)
    totals = marts.team_season_totals(marts.team_match_results(marts.fct_matches(streaming_tables)))
    participants = marts.season_participants(static)

    def emit(batch: DataFrame, epoch_id: int) -> None:
        marts.rank_standings(participants, batch).write.mode("overwrite").parquet(sink_path)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(emit)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_standings(
    spark: SparkSession,
    matches_path: str,
    static: LeagueTables,
    sink_path: str,
    checkpoint_path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume every available match file, then return the table the stream emitted last."""
    query = start_stream_standings(
        read_match_stream(spark, matches_path, files_per_trigger), static, sink_path, checkpoint_path
    )
    query.awaitTermination()
    return spark.read.parquet(sink_path)
