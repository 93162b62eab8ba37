"""Structured Streaming jobs over arriving files.

* ``quality_gate_stream``   cleans each arriving export file alone and reports it once
* ``vacancy_state_stream``  merges each arriving file into the current-state table
* ``marketing_funnel_stream`` keeps per-channel funnel totals current as rows arrive

Each micro-batch writes its outputs under a folder named by the batch id, or commits a
state version numbered by it, so a batch Spark replays after a failure rewrites the same
output instead of adding a second copy. The file source's checkpoint records which
files each batch took, so a restart resumes with the first file not yet processed.
"""
