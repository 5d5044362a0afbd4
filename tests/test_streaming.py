"""Tests for the streaming jobs across micro-batches, restarts and batch replays. All messages are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import raise_error

from kerbline.feeds import FHV, GREEN, YELLOW
from kerbline.session import create_small_dataframe
from kerbline.sources.topics import (
    RECORD_SCHEMA,
    FolderTopics,
    KafkaTopics,
    from_kafka_columns,
)
from kerbline.streaming import metrics, rides
from kerbline.streaming.bases import BaseSessions, BaseStatus
from kerbline.streaming.cleaning import DistinctRides, LiveFacts
from kerbline.streaming.files import DailyTotals
from kerbline.streaming.follow_on import FollowOnRides
from kerbline.streaming.rides import METRICS_TOPIC, MIRROR_TOPIC, RIDES_TOPIC
from kerbline.streaming.runs import StreamRun, append_to_files, await_all
from tests.support import (
    make_csv_line,
    list_parquet_files,
    collect_sorted_rows,
    make_trips_df,
    write_monthly_file,
    make_zones_df,
)

MIDNIGHT = datetime(2022, 4, 12)


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def format_timestamp(seconds: float | None) -> str:
    return (
        "" if seconds is None else f"{at(seconds).isoformat(timespec='milliseconds')}Z"
    )


def ride(
    base="Q1", pickup=None, dropoff=None, origin="1", destination="1", shared=""
) -> str:
    return f"{base},{format_timestamp(pickup)},{format_timestamp(dropoff)},{origin},{destination},{shared},"


class StreamHarness:
    """Test harness with a file-based topic source, an output directory and a single checkpoint."""

    def __init__(self, spark, base_dir: Path):
        self.source = FolderTopics(spark, str(base_dir / "source"))
        self.path = str(base_dir / "output")
        self.sink = FolderTopics(spark, self.path)
        self.run = StreamRun(spark, str(base_dir / "checkpoint"), catch_up=True)
        self._offset = 0

    def send(
        self, *records: tuple[float, str | None], topic: str = RIDES_TOPIC
    ) -> None:
        """Publish (timestamp, value) records to `topic`, with timestamps in seconds after midnight."""
        rows = [
            (
                topic,
                0,
                self._offset + index,
                at(sent_at).replace(tzinfo=timezone.utc),
                b"K",
                value and value.encode(),
            )
            for index, (sent_at, value) in enumerate(records)
        ]
        self._offset += len(rows)
        batch_path = f"{self.source.folder(topic).path}/{self._offset}"
        create_small_dataframe(self.source.spark, rows, RECORD_SCHEMA).write.parquet(
            batch_path
        )

    def lose_last_commit(self) -> None:
        """Delete the latest commit log entry to simulate a crash between writing a batch and committing it."""
        for commit_log in Path(self.run.checkpoint).rglob("commits"):
            last_batch_id = max(
                int(entry.name)
                for entry in commit_log.iterdir()
                if entry.name.isdigit()
            )
            (commit_log / str(last_batch_id)).unlink()
            (commit_log / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def bench(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_counts_are_updated_until_their_window_closes(bench):
    for batch in ([1, 9, 10], [5, 55], [2, 39.999, 40, 56]):
        bench.send(*[(sent_at, ride()) for sent_at in batch], (batch[-1], None))
        query = metrics.start_relay(bench.source, bench.sink, bench.run, metrics=True)
        await_all(query)
    assert query.name == METRICS_TOPIC

    def make_message(start, location, count):
        return (
            METRICS_TOPIC,
            location,
            f"{format_timestamp(start)},{format_timestamp(start + 10)},{location or ''},{count}",
        )

    updates = [
        (0, "1", 2),
        (0, "1", 3),
        (10, "1", 1),
        (40, "1", 1),
        (50, "1", 1),
        (50, "1", 2),
    ]
    updates += [(10, None, 1), (50, None, 1), (50, None, 2)]
    assert collect_sorted_rows(
        rides.read_topic_messages(bench.sink, METRICS_TOPIC)
    ) == [make_message(*update) for update in updates]
    latest = metrics.get_latest_metrics(bench.sink.read([METRICS_TOPIC])).filter(
        "pulocationid = 1"
    )
    assert collect_sorted_rows(latest.select("window_start", "ride_count")) == [
        (at(0), 3),
        (at(10), 1),
        (at(40), 1),
        (at(50), 2),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 3


def test_run_sets_state_partitions_without_changing_session_conf(spark, bench):
    original_conf = spark.conf.getAll
    bench.send((0, ride()))
    query = metrics.start_metrics(
        bench.source, bench.sink, replace(bench.run, name="counts", state_partitions=3)
    )
    await_all(query)
    assert (
        query.name,
        query.lastProgress["stateOperators"][0]["numShufflePartitions"],
    ) == ("counts", 3)
    assert spark.conf.getAll == original_conf


def test_metrics_and_mirror_modes_are_mutually_exclusive(bench):
    with pytest.raises(ValueError, match="either"):
        metrics.start_relay(
            bench.source, bench.sink, bench.run, metrics=True, mirror=True
        )


def test_mirror_is_idempotent_on_batch_replay(bench):
    bench.send((1, ride(" Q1 ", 5, origin="7", shared="1")), (2, "noise"))
    await_all(metrics.start_relay(bench.source, bench.sink, bench.run))
    bench.lose_last_commit()
    bench.send((3, None))
    bench.send((4, ride()), topic="elsewhere")
    await_all(metrics.start_relay(bench.source, bench.sink, bench.run))
    assert collect_sorted_rows(rides.read_topic_messages(bench.sink, MIRROR_TOPIC)) == [
        (
            MIRROR_TOPIC,
            "7",
            f"K,{format_timestamp(1)},Q1,{format_timestamp(5)},,7,1,1.0,",
        ),
        (MIRROR_TOPIC, None, f"K,{format_timestamp(2)},noise,,,,,,"),
        (MIRROR_TOPIC, None, f"K,{format_timestamp(3)},,,,,,,"),
    ]


def test_relay_is_not_triggered_by_its_own_output(bench):
    bench.send((0, ride()))
    for _ in range(2):
        await_all(metrics.start_relay(bench.source, bench.source, bench.run))
    assert len(list(Path(bench.source.folder(MIRROR_TOPIC).path).iterdir())) == 1


def test_offsets_increase_across_publishes(spark, bench):
    for base in ("Q1", "Q2"):
        rides.publish_rides(
            make_trips_df(spark, FHV, [{"affiliated_base_number": base}]), bench.source
        )
    first, second = collect_sorted_rows(
        bench.source.read([RIDES_TOPIC]).select("msg_key", "msg_offset")
    )
    assert first[1] < second[1]


def test_stream_resumes_after_last_processed_record(spark, bench):
    for value in ("first", "second"):
        bench.send((0, value))
        bench.send((0, "not followed"), topic=MIRROR_TOPIC)
        await_all(
            append_to_files(
                rides.stream_topics_as_text(bench.source), bench.path, bench.run
            )
        )
    assert collect_sorted_rows(spark.read.parquet(bench.path)) == [
        (RIDES_TOPIC, "K", at(0), "first"),
        (RIDES_TOPIC, "K", at(0), "second"),
    ]


def test_redelivered_records_are_deduplicated_within_watermark(spark, bench):
    table = DistinctRides(spark, bench.path)
    batches = [
        [(1, "A")] * 50 + [(2, "A"), (2, None)],
        [(1, "A"), (2, None), (500, "B")],
        [(3, "too late"), (500, "B")],
    ]
    for batch in batches:
        bench.send(*batch)
        query = table.follow(bench.source, bench.run, lateness=timedelta(minutes=1))
        await_all(query)
    bench.send((499, "C"), (500, "B"))
    await_all(table.follow(bench.source, bench.run, lateness=timedelta(minutes=1)))
    bench.lose_last_commit()
    await_all(table.follow(bench.source, bench.run, lateness=timedelta(minutes=1)))
    deduplicated = collect_sorted_rows(
        table.read().select("msg_time", "dispatching_base_num")
    )
    assert deduplicated == [
        (at(1), "A"),
        (at(2), "A"),
        (at(2), None),
        (at(499), "C"),
        (at(500), "B"),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_each_record_becomes_one_fact_or_one_reject(spark, bench):
    table = LiveFacts(spark, bench.path)
    bench.send((0, ride(pickup=60)), (0, ride(origin="5")), (0, None))
    await_all(table.follow(bench.source, make_zones_df(spark), bench.run))
    bench.lose_last_commit()
    bench.send((0, ride(destination="4")), (0, ride(destination="4.0")))
    await_all(table.follow(bench.source, make_zones_df(spark), bench.run))
    assert collect_sorted_rows(
        table.read().select("msg_offset", "dropoff_borough")
    ) == [(0, "North"), (3, "south")]
    assert collect_sorted_rows(table.rejects()) == collect_sorted_rows(
        bench.source.read([RIDES_TOPIC]).filter("msg_offset IN (1, 2, 4)")
    )
    assert any("pickup_date=2022-04-12" in path for path in table.read().inputFiles())


def test_stale_count_does_not_overwrite_newer_count(spark, bench):
    table = metrics.LatestCounts(spark, bench.path)
    window = f"{format_timestamp(0)},{format_timestamp(10)}"
    bench.send(
        (20, f"{window},7,5"),
        (20, f"{window},,9"),
        (90, f"{window},7,"),
        topic=METRICS_TOPIC,
    )
    await_all(table.follow(bench.source, bench.run))
    bench.lose_last_commit()
    bench.send((19, f"{window},7,99"), (20, f"{window},,2"), topic=METRICS_TOPIC)
    await_all(table.follow(bench.source, bench.run))
    assert collect_sorted_rows(table.read()) == [
        (at(0), at(10), 7, 5, at(20)),
        (at(0), at(10), None, 2, at(20)),
    ]


def test_sliding_window_counts_accumulate_across_batches(spark, bench):
    table = metrics.BusiestZones(spark, bench.path)
    for batch in ([(59, "1"), (59, "2"), (59, "5"), (59, "5")], [(50, "2"), (60, "3")]):
        bench.send(*[(sent_at, ride(origin=origin)) for sent_at, origin in batch])
        await_all(table.follow(bench.source, bench.run))
    top_zones = table.read(make_zones_df(spark), places=2).select(
        "window_start", "place", "pulocationid", "ride_count"
    )
    expected = [
        (at(60 * minute), *ranked_zone)
        for minute in range(-4, 1)
        for ranked_zone in [(1, 2, 2), (2, 1, 1)]
    ]
    assert collect_sorted_rows(top_zones) == [*expected, (at(60), 1, 3, 1)]


def test_late_ride_merges_two_sessions(spark, bench):
    table = BaseSessions(spark, bench.path)
    far_future = 10**9
    bench.send(
        *[(0, ride(pickup=pickup)) for pickup in (0, 3600, 5400.001, far_future, None)]
    )
    await_all(table.follow(bench.source, bench.run))
    assert table.read().count() == 4
    bench.send(
        (4000, ride(" q1", pickup=1800)), (1, ride(pickup=0)), (1, ride("", pickup=0))
    )
    await_all(table.follow(bench.source, bench.run))
    sessions = [(0, 3600, 4), (5400.001, 5400.001, 1), (far_future, far_future, 1)]
    assert collect_sorted_rows(table.read()) == [
        ("Q1", at(first), at(last), count) for first, last, count in sessions
    ]


def test_status_is_emitted_only_for_changed_bases(spark, bench):
    table = BaseStatus(spark, bench.path)
    bench.send((9, ride(destination="", shared="1.0")), (1, ride("Q2", origin="")))
    await_all(table.follow(bench.source, bench.run))
    bench.lose_last_commit()
    bench.send((5, ride("q1", origin="2")), (6, ride()))
    await_all(table.follow(bench.source, bench.run))
    assert collect_sorted_rows(table.read()) == [
        ("Q1", 3, 1, 2, at(9), None),
        ("Q2", 1, 0, 0, at(1), 1),
    ]
    assert table.changes.read().count() == 3


def test_follow_on_rides_match_regardless_of_arrival_order(spark, bench):
    table = FollowOnRides(spark, bench.path)
    bench.send(
        (3500, ride(pickup=1600)),
        (3500, ride(pickup=1600.001)),
        (3500, ride("Q2", pickup=1000)),
    )
    await_all(table.follow(bench.source, bench.run))
    bench.send(
        (3700, ride(pickup=1000, dropoff=1000)),
        (3700, ride(pickup=1001.9)),
        (3700, ride(pickup=999.999)),
    )
    await_all(table.follow(bench.source, bench.run))
    bench.lose_last_commit()
    bench.send((10, ride(" q1", pickup=1000)), (10, ride(pickup=1000, origin="2")))
    await_all(table.follow(bench.source, bench.run))
    assert collect_sorted_rows(table.read()) == [
        (0, 3, 0, offset, "Q1", 1, gap) for offset, gap in [(0, 600), (4, 1), (6, 0)]
    ]


def test_follow_on_rides_sent_days_apart_match_and_unrelated_partitions_are_pruned(
    spark, bench
):
    table = FollowOnRides(spark, bench.path)
    week = 7 * 86_400
    bench.send((0, ride(dropoff=86_399)), (0, ride(dropoff=week)))
    await_all(table.follow(bench.source, bench.run))
    list_parquet_files(f"{bench.path}/history")[-1].write_bytes(b"would fail any read")
    bench.send((week, ride(pickup=86_999)))
    await_all(table.follow(bench.source, bench.run))
    assert collect_sorted_rows(table.read()) == [(0, 0, 0, 2, "Q1", 1, 600)]


def test_follow_on_rides_emit_each_pair_once_for_skewed_join_key(spark, bench):
    table = FollowOnRides(spark, bench.path)
    for _ in range(2):
        bench.send(*[(0, ride(dropoff=10))] * 1200, *[(0, ride(pickup=20))] * 2)
        await_all(table.follow(bench.source, bench.run))
    assert table.read().count() == table.read().distinct().count() == 2400 * 4


def test_messages_with_excess_fields_do_not_fail_the_stream(spark, bench):
    table = metrics.LatestCounts(spark, f"{bench.path}/counts")
    extra_fields = ",x" * 100_000
    bench.send(
        (20, f"{format_timestamp(0)},{format_timestamp(10)},7,5{extra_fields}"),
        topic=METRICS_TOPIC,
    )
    bench.send((1, ride(origin="7") + extra_fields))
    await_all(table.follow(bench.source, bench.run.branch("counts")))
    await_all(metrics.start_relay(bench.source, bench.sink, bench.run.branch("mirror")))
    assert collect_sorted_rows(table.read()) == [(at(0), at(10), 7, 5, at(20))]
    assert collect_sorted_rows(rides.read_topic_messages(bench.sink, MIRROR_TOPIC)) == [
        (MIRROR_TOPIC, "7", f"K,{format_timestamp(1)},Q1,,,7,1,,")
    ]


def test_incoming_files_are_counted_exactly_once(spark, bench, tmp_path):
    input_dir = tmp_path / "inbox"
    totals = DailyTotals(spark, bench.path)
    write_monthly_file(
        input_dir,
        GREEN,
        "2020-12",
        [
            make_csv_line(GREEN),
            make_csv_line(GREEN, pickup="2020-12-01 00:00:00"),
            "bad",
        ],
    )
    write_monthly_file(
        input_dir, GREEN, "2019-02", [make_csv_line(GREEN)], suffix=".csv.tmp"
    )
    await_all(totals.follow(str(input_dir), bench.run))
    bench.lose_last_commit()
    write_monthly_file(
        input_dir,
        GREEN,
        "2019-01",
        [make_csv_line(GREEN), make_csv_line(GREEN, pickup="")],
        suffix=".csv",
    )
    write_monthly_file(
        input_dir, YELLOW, "2019-01", [make_csv_line(YELLOW, total_amount="")]
    )
    await_all(totals.follow(str(input_dir), bench.run))
    assert collect_sorted_rows(totals.read()) == [
        ("green", date(2019, 1, 15), 2, Decimal(5)),
        ("green", date(2020, 12, 1), 1, Decimal("2.5")),
        ("yellow", date(2019, 1, 15), 1, None),
    ]
    assert collect_sorted_rows(
        totals.bad_lines().select("source_month", "line_text")
    ) == [("2020-12", "bad")]


def test_await_all_stops_other_queries_when_one_fails(bench):
    bench.send((0, ride()))
    records = bench.source.subscribe([RIDES_TOPIC])
    unbounded_run = replace(bench.run, catch_up=False, interval="1 second")
    healthy = append_to_files(
        records, f"{bench.path}/healthy", unbounded_run.branch("healthy")
    )
    failing = append_to_files(
        records.filter(raise_error("broken").isNull()),
        f"{bench.path}/x",
        unbounded_run.branch("x"),
    )
    with pytest.raises(StreamingQueryException, match="broken"):
        await_all(healthy, failing)
    assert not healthy.isActive


def test_kafka_options_and_columns(spark):
    kafka = KafkaTopics(spark, "broker.invalid:9092", {"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "minPartitions": "64",
    }
    assert kafka.source_options([RIDES_TOPIC, MIRROR_TOPIC]) == {
        **common_options,
        "subscribe": "rides,rides_mirror",
    }
    assert kafka.sink_options(METRICS_TOPIC) == {
        **common_options,
        "topic": "rides_metrics",
    }
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    kafka_schema += ", timestampType int"
    assert (
        from_kafka_columns(create_small_dataframe(spark, [], kafka_schema)).dtypes
        == create_small_dataframe(spark, [], RECORD_SCHEMA).dtypes
    )
