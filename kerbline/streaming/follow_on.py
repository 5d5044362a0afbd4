"""Detect follow-on rides: pickups shortly after a dropoff by the same base at the same location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, count, expr, floor, lit
from pyspark.sql.streaming import StreamingQuery

from kerbline.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND
from kerbline.operators.joins import broadcast_if_small, prefilter_by_keys
from kerbline.operators.sequences import replicate_to_buckets
from kerbline.sources.batches import BatchFolder
from kerbline.sources.partitions import PartitionedFolder, collect_distinct_periods
from kerbline.sources.topics import TopicSource
from kerbline.streaming.bases import stream_base_rides
from kerbline.streaming.runs import StreamRun, held
from kerbline.workspace import stored

_PAIR_SCHEMA = (
    "first_partition bigint, first_offset bigint, next_partition bigint, next_offset bigint, "
    "base_number string, locationid int, gap_seconds bigint"
)
_HISTORY_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, base_number string, is_end boolean, locationid int, moment bigint, "
    "slot bigint, trip_day bigint, batch_no bigint"
)
_JOIN_KEYS = ["slot", "base_number", "locationid"]

# Target number of dropoffs per salt value (tile) when salting a skewed join key.
_ENDPOINTS_PER_TILE = 1000


def _bucket_trip_endpoints(rides: DataFrame, max_gap_micros: int) -> DataFrame:
    """Unpivot each ride into pickup and dropoff rows and assign each to a time bucket (``slot``).

    A dropoff is replicated to the next bucket if that bucket starts within ``max_gap_micros``.
    """
    stack_args = "true, dolocationid, unix_micros(dropoff_datetime), false, pulocationid, unix_micros(pickup_datetime)"
    stack_sql = f"stack(2, {stack_args}) AS (is_end, locationid, moment)"
    endpoints = rides.selectExpr(
        "msg_partition", "msg_offset", "base_number", stack_sql
    )
    bucket_width = 2 * max_gap_micros + 1
    event_micros = col("moment")
    last_bucket = floor(
        (event_micros + col("is_end").cast("long") * max_gap_micros) / bucket_width
    )
    bucketed = replicate_to_buckets(
        endpoints.dropna(), "slot", floor(event_micros / bucket_width), last_bucket
    )
    return bucketed.withColumn(
        "trip_day",
        floor(col("slot") * bucket_width / (SECONDS_PER_DAY * MICROS_PER_SECOND)),
    )


def _find_new_pairs(endpoints: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return the dropoff-pickup pairs in `_bucket_trip_endpoints` output where at least one side ``is_new``.

    The pair count is quadratic in the rides per join key, so skewed keys are salted on the dropoff side.
    """
    salt_counts = (
        endpoints.filter("is_end")
        .groupBy(*_JOIN_KEYS)
        .agg(ceil(count("*") / _ENDPOINTS_PER_TILE).alias("tiles"))
    )
    endpoints = endpoints.join(
        broadcast_if_small(stored(salt_counts.filter("tiles > 1"), "crowded")),
        _JOIN_KEYS,
        "left",
    ).fillna(1, "tiles")
    dropoffs = endpoints.filter("is_end").selectExpr(
        *_JOIN_KEYS,
        "is_new AS first_is_new",
        "pmod(xxhash64(msg_offset), tiles) AS tile",
        "moment AS ended",
        "msg_partition AS first_partition",
        "msg_offset AS first_offset",
    )
    pickups = (
        endpoints.filter("NOT is_end")
        .withColumn(
            "first_is_new", expr("explode(IF(is_new, array(true, false), array(true)))")
        )
        .withColumn("tile", expr("explode(sequence(0, tiles - 1))"))
    )
    pairs = dropoffs.join(pickups, [*_JOIN_KEYS, "first_is_new", "tile"]).filter(
        f"moment - ended BETWEEN 0 AND {max_gap_micros}"
    )
    return pairs.filter(
        "first_offset != msg_offset OR first_partition != msg_partition"
    ).selectExpr(
        "first_partition",
        "first_offset",
        "msg_partition AS next_partition",
        "msg_offset AS next_offset",
        "base_number",
        "locationid",
        f"(moment - ended) DIV {MICROS_PER_SECOND} AS gap_seconds",
    )


class FollowOnRides:
    """A table under ``path`` of record pairs where the second ride follows the first within ``max_gap_seconds``.

    A stream-stream join would keep all records for a key in one task's state and would have to
    evict old ones. Instead, ride history is stored in a table partitioned by trip day. Each micro-batch
    reads only the affected partitions and is joined to the rides that share one of its join keys.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_seconds: int = 600):
        self._history = PartitionedFolder(
            spark, f"{path}/history", _HISTORY_SCHEMA, "trip_day"
        )
        self._found = BatchFolder(spark, f"{path}/pairs", _PAIR_SCHEMA)
        self._reach = max_gap_seconds * MICROS_PER_SECOND

    def follow(self, source: TopicSource, run: StreamRun) -> StreamingQuery:
        """Start the query that matches records, regardless of arrival order or the delay between them."""
        rides = stream_base_rides(
            source,
            "pickup_datetime",
            "dropoff_datetime",
            "pulocationid",
            "dolocationid",
        )
        return run.start(
            _bucket_trip_endpoints(rides, self._reach).writeStream.foreachBatch(
                self._match
            ),
            "append",
        )

    def read(self) -> DataFrame:
        """Return all pairs so far, with both records' partition and offset, base, location and gap in seconds."""
        return self._found.read()

    def _match(self, batch_df: DataFrame, batch_no: int) -> None:
        with held(batch_df):
            trip_days = collect_distinct_periods(batch_df, "trip_day")
            if not trip_days:
                return
            new_endpoints = batch_df.withColumn("batch_no", lit(batch_no))
            self._history.write(
                new_endpoints.hint("rebalance", "trip_day"), within=["batch_no"]
            )
            prior_endpoints = prefilter_by_keys(
                self._history.read(trip_days).filter(col("batch_no") < batch_no),
                batch_df,
                _JOIN_KEYS,
            )
            endpoints = new_endpoints.unionByName(prior_endpoints).withColumn(
                "is_new", col("batch_no") == batch_no
            )
            self._found.append(_find_new_pairs(endpoints, self._reach), batch_no)
