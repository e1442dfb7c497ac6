"""Shared defaults of the named jobs."""

from __future__ import annotations

import datetime as dt

#: Transaction time the warehouse jobs stamp when the caller gives none: the
#: end of the week the input covers, so reruns give identical rows.
DEFAULT_AS_OF = dt.datetime(2025, 3, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def fail_if(condition: bool, message: str) -> None:
    if condition:
        raise RuntimeError(message)
