"""Reporting of non-fatal job failures."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_failure(step: str, error: Exception) -> str:
    """Log a failed step with its traceback and return a one-line summary."""
    log.error("%s failed; the other steps go on", step, exc_info=error)
    first_line = str(getattr(error, "java_exception", error)).partition("\n")[0]
    return f"{step}: {type(error).__name__}: {first_line}"


def describe_unreadable_paths(
    kind: str, files_df: DataFrame, limit: int = 50
) -> list[str]:
    """Return a message per unreadable ``(source_id, file_path)``, summarizing any past ``limit``."""
    paths_df = files_df.select("source_id", "file_path").distinct()
    rows = paths_df.orderBy("source_id", "file_path").take(limit + 1)
    messages = [
        f"{kind}: source {source_id}: cannot read {path}"
        for source_id, path in rows[:limit]
    ]
    if len(rows) > limit:
        messages.append(f"{kind}: cannot read {paths_df.count() - limit} more paths")
    return messages
