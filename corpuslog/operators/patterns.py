"""Frequent sequences: lists of items that many keys have in this order, with gaps allowed."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslog.session import materialize

#: Events of a key up to which its history is searched whole.
WHOLE_HISTORY = 1_000
#: Items after a common beginning that one task searches; more are shared out by their next item.
TASK_ITEMS = 1_000_000


def _useful(longest: int):
    """Of the events of a group, those at which the first match of some sequence of up to ``longest`` items ends.

    An item's first match ends at an event if the rest of the sequence matched at or after the item's event
    before.  So for each item the shortest sequence matched since then is kept, and one more item ends here.
    """

    def reduce(table: pa.Table) -> pa.Table:
        table = table.sort_by([("time", "ascending"), ("tie", "ascending")])
        shortest: dict[str, int] = {}
        kept = []
        for item in table.column("item").to_pylist():
            length = shortest.get(item, 0) + 1
            kept.append(length <= longest)
            for other, known in shortest.items():
                if known > length:
                    shortest[other] = length
            shortest[item] = length
        return table.filter(pa.array(kept, pa.bool_()))

    return reduce


def frequent_sequences(events: DataFrame, share: float) -> DataFrame:
    """Sequences of two or more items that at least ``share`` of all keys have: items, keys.

    ``events`` has ``key``, ``item``, and ``time`` and ``tie``, which order the events of a key.  A key has a sequence if
    its events hold the items in this order; others may lie between.

    No sequence is longer than the events of the keys that have it, which bounds the length by what a
    ``share`` of the keys reach.  From the history of a longer key only the events matter at which
    a first match of such a sequence can end.  For keys with more than ``WHOLE_HISTORY`` events the others are left
    out, hour by hour and then over the whole history, so that a key with a large part of all events is no larger
    than it needs to be.  Shorter histories are cheaper to search whole than to reduce one by one.
    """
    stored = materialize(events.select("key", "item", "time", "tie"))
    sizes = materialize(stored.groupBy("key").agg(F.count("*").alias("events")))
    # A quantile a little above the one asked for, as it is approximate and must not be too low.
    keys, longest = sizes.agg(F.count("*"), F.percentile_approx("events", 1 - 0.9 * share, 10_000)).first()
    if not keys:
        return events.sparkSession.createDataFrame([], "items array<string>, keys long")
    whole = F.col("events") <= max(longest, WHOLE_HISTORY)
    short = stored.join(sizes.where(whole), "key", "left_semi")
    long, schema = stored.join(sizes.where(~whole), "key", "left_semi"), stored.schema
    for group in (["key", F.floor(F.unix_seconds("time") / 3600)], ["key"]):
        long = long.groupBy(*group).applyInArrow(_useful(longest), schema)
    ordered = F.sort_array(F.collect_list(F.struct("time", "tie", "item")))
    histories = short.unionByName(long).groupBy("key").agg(F.transform(ordered, lambda e: F.array(e["item"])).alias("sequence"))
    least = math.ceil(share * keys - 1e-9)
    search = PrefixSpan(minSupport=(least - 0.5) / keys, maxPatternLength=2**31 - 1, maxLocalProjDBSize=TASK_ITEMS)
    found = search.findFrequentSequentialPatterns(materialize(histories.select("sequence")))
    return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("items"), F.col("freq").alias("keys"))
