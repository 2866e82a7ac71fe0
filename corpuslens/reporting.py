"""Log job metrics through the ``corpuslens`` logger."""

import logging
from collections.abc import Mapping

log = logging.getLogger("corpuslens")


def log_metrics(prefix: str, metrics: Mapping) -> None:
    """Log metrics on one line as ``name=value`` pairs."""
    log.info(
        "%s: %s",
        prefix,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )


def configure_logging() -> None:
    """Enable INFO-level logging to stderr for command-line programs."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
