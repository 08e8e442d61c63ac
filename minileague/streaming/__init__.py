"""Structured Streaming jobs that keep the stored tables current as payloads land.

Each job reads its landed tables as one unbounded stream (several sources
are tagged and unioned, so a single ``foreachBatch`` owns every write and
batches never race). State tables are bucketed by a hash of the key and a
micro-batch rewrites only the buckets it touches with an idempotent merge:
earliest appearance wins for managers, latest fetch wins for squad pages.
Replaying a batch after a failure therefore changes nothing, and the
stream's checkpoint makes a restart resume where it stopped.
"""

from minileague.streaming.attributes import stream_build_attributes
from minileague.streaming.managers import stream_load_managers
from minileague.streaming.picks import stream_load_picks, stream_standings_all_gameweeks

__all__ = [
    "stream_build_attributes",
    "stream_load_managers",
    "stream_load_picks",
    "stream_standings_all_gameweeks",
]
