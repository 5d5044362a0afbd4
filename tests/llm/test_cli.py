"""Tests for the text operator CLI."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from kerbline.llm import cli
from kerbline.llm.queries import license_mentions
from kerbline.session import create_small_dataframe
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


def test_job_writes_output_and_does_not_overwrite(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "licences")
    cli.main(["license_mentions", sample_dir, output_path])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(["license_mentions", sample_dir, output_path])
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        license_mentions(spark, sample_dir)
    )


def test_formats_event_log_as_training_text(spark, tmp_path):
    # Synthetic chat events.
    events = [(1, 0, 0, "message", "assistant", "He"), (1, 0, 1, "delta", None, "llo")]
    chat_log = create_small_dataframe(
        spark,
        events,
        "conv_id long, turn long, seq long, kind string, role string, text string",
    )
    chat_log.write.parquet(str(tmp_path / "chat_events.parquet"))
    cli.main(["formatted_chats", str(tmp_path), str(tmp_path / "chats")])
    assert (
        spark.read.parquet(str(tmp_path / "chats")).first().formatted
        == "<|turn|>assistant<|text|>Hello<|end|>"
    )


def test_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.main(["read_table", "tables", "output"])
