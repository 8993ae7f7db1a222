"""A join helper that broadcasts a side only after checking its size.

File-level tables (one row per file or per ticker) are usually small enough to
broadcast, which turns a semi join against the payloads, whose content column is the
bulk of the data, into a map-side filter. Their size still grows with the dump, so the
helper counts the side first and falls back to a shuffle join beyond the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closeline.session import ensure_checkpoint_dir

# Largest file- or ticker-level side broadcast to every executor. At about 100 bytes a
# row this stays near 50 MB.
MAX_BROADCAST_ROWS = 500_000


def checked_side(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Materialise ``small`` and return it broadcast-hinted when it fits, else as is.

    The side is checkpointed (eagerly, into the shared checkpoint folder) so the size
    check and the join read the same rows without computing the side twice, and a lost
    executor never forces its recomputation. Each call writes a new checkpoint, so a
    later run over changed inputs never sees an earlier run's rows.
    """
    ensure_checkpoint_dir(small.sparkSession)
    kept = small.checkpoint(eager=True)
    if kept.count() <= max_rows:
        return F.broadcast(kept), True
    return kept, False
