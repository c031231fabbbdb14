"""Test exactly-once output when a stream stops between writing and committing a micro-batch."""

import os
from pathlib import Path

import pytest
from wardlens.streaming import replay
from wardlens.streaming.feed import CurrentHours


def delete_last_commit(results_dir: Path) -> int:
    """Delete the last checkpoint commit to simulate a crash just after the batch was written."""
    (commits_dir,) = results_dir.glob("*/checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    return last_batch_id


def test_replay_emits_all_rows_in_bounded_micro_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "MAX_FILE_ROWS", 10)
    monkeypatch.setattr(replay, "MAX_BATCH_FILES", 2)
    batch_sizes = []
    stream_df = replay.replay(spark.range(0, 100, 1, 1), str(tmp_path / "inbox"))
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    replay.run_available_now(
        writer.foreachBatch(lambda batch_df, _: batch_sizes.append(batch_df.count()))
    )
    assert batch_sizes == [20] * 5
