"""tierkit: Spark jobs over a tactics-game roster and a fan popularity poll.

The library loads related tables against declared schemas, checks keys and
cross-table rules, and answers analytical questions about them: which classes
a character can reach, which weapons that opens, how stats grow over promotion
paths and how likely a cap is, and how poll entries rank, pair and move.

Every job is a DataFrame-in, DataFrame-out function built from Spark's own
operators, so Catalyst plans the joins, shuffles and scans.
"""

from tierkit.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
