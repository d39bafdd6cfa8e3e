"""Continuous close: Structured Streaming jobs over ledger and billing data.

No watermarks are used, because a late-arriving posting must still count in its accounting month.
Results do not depend on micro-batch boundaries, arrival order or restarts.

Each `stream_...` function connects streaming DataFrames from any source to stored tables and
returns the writer, which can be started with any trigger. The matching `replay_...` job runs it
over the stored source tables, for backfills or testing.
"""
