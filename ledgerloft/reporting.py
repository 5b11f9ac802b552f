"""Logging helpers for jobs. All messages go to the `ledgerloft` logger at INFO level."""

import logging
from collections.abc import Iterable

LOGGER = logging.getLogger("ledgerloft")


def log_message(message: str, *args: object) -> None:
    """Log one line."""
    LOGGER.info(message, *args)


def log_list(title: str, entries: Iterable[object]) -> None:
    """Log a title with one indented line per entry."""
    LOGGER.info("%s:%s", title, "".join(f"\n  {entry}" for entry in entries))
