"""Resolve the logical run time of a job."""

import os
from datetime import datetime

# Environment variable that overrides the current time, for scheduler backfills and tests.
NOW_ENV_VAR = "LEDGERFLOW_NOW"

Now = datetime | None


def present(now: Now = None) -> datetime:
    """Return ``now`` if given, else the ISO timestamp in ``LEDGERFLOW_NOW``, else the local time."""
    if now is not None:
        return now
    env_value = os.environ.get(NOW_ENV_VAR)
    return datetime.fromisoformat(env_value) if env_value else datetime.now()
