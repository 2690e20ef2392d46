"""Backfill a streaming job by replaying historical data in arrival order.

After each delivery the job resumes from its checkpoint, processes the available data and stops.
"""

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from basketweave.sources.filesystem import FileSystem
from basketweave.sources.lines import write_line_files
from basketweave.streaming.job import StreamJob


def split_by_arrival(df: DataFrame, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive, equal-length ``received_at`` intervals."""
    duration_sql = "(max(received_at) - min(received_at))"
    start_times = df.selectExpr(
        *(
            f"string(min(received_at) + {duration_sql} * {index} / {num_splits})"
            for index in range(num_splits)
        )
    ).first()
    if start_times[0] is None:
        return []
    lower_bounds = [f"received_at >= TIMESTAMP_NTZ '{start}'" for start in start_times]
    return [
        df.where(f"{bound} AND NOT {next_bound}")
        for bound, next_bound in pairwise([*lower_bounds, "false"])
    ]


def replay_rows(
    job: StreamJob, df: DataFrame, schema: str, deliveries: int = 3
) -> DataFrame:
    """Conform ``df`` to ``schema``, replay it through the job and return the job's result."""
    backlog_dir = _make_backlog_path(job)
    splits = split_by_arrival(df.to(StructType.fromDDL(schema)), deliveries)
    for index, split_df in enumerate(splits):
        split_df.write.parquet(f"{backlog_dir}/{index}")
        _move_to_landing(job, backlog_dir, [str(index)])
    return job.result()


def replay_files(job: StreamJob, lines_df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Write ``lines_df`` as text files, replay them through the job and return the job's result."""
    backlog_dir = _make_backlog_path(job)
    write_line_files(lines_df, backlog_dir)
    subdirs = FileSystem(job.spark).names(backlog_dir)
    for offset in range(min(deliveries, len(subdirs))):
        _move_to_landing(job, backlog_dir, subdirs[offset::deliveries])
    return job.result()


def _make_backlog_path(job: StreamJob) -> str:
    """Return a unique path on the job's file system, so a move to landing is just a rename."""
    return f"{job.folder}/backlog/{uuid.uuid4().hex}"


def _move_to_landing(job: StreamJob, backlog_dir: str, subdirs: list[str]) -> None:
    """Move ``subdirs`` to the landing directory and run the job on the available data.

    Subdirectories already moved by an earlier, interrupted backfill are not moved again.
    """
    fs = FileSystem(job.spark)
    landing_dir = f"{job.folder}/landing"
    for subdir in subdirs:
        if not fs.exists(f"{landing_dir}/{subdir}"):
            fs.move(f"{backlog_dir}/{subdir}", f"{landing_dir}/{subdir}")
    job.catch_up(landing_dir)
