"""Joins of whole documents with lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.session import materialize

#: Lists of up to so many ids are sent to every executor, so that the documents stay where they are.
SENT_IDS = 1_000_000


def id_list(ids: DataFrame) -> DataFrame:
    """``ids``, stored once, and marked for broadcast if it has at most ``SENT_IDS`` rows; else joined by shuffling."""
    stored = materialize(ids)
    return F.broadcast(stored) if stored.count() <= SENT_IDS else stored
