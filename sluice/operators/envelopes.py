"""Page envelopes: choosing the latest copy of a page, exploding and wrapping.

An envelope is ``{data: [record, ...], type: <feed>, page: <int>}``. Landing
once kept one file per feed, day and page and overwrote it on every new copy;
here all copies are kept and the latest copy is chosen when reading.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.schemas import FEED_TOPICS

PAGE_KEY = ["type", "snapshot_date", "page"]
# Message order that decides which copy of a page is the latest.
MESSAGE_ORDER = ["message_ts", "offset", "partition"]


def latest_copies(envelopes: DataFrame, order=MESSAGE_ORDER, keys=PAGE_KEY) -> DataFrame:
    """One row per page key: the copy with the greatest ``order``.

    Planned as a partial aggregate before the shuffle, so a page key with many
    copies is reduced on the map side instead of landing whole in one task.
    """
    payload = [c for c in envelopes.columns if c not in keys]
    return (
        envelopes.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
        .select(*keys, "_latest.*")
    )


def explode_records(envelopes: DataFrame, data_col: str = "data") -> DataFrame:
    """One row per element of ``data`` with its position ``pos`` (from 0) as ``record``.

    An empty array yields no row.
    """
    keep = [c for c in envelopes.columns if c != data_col]
    return envelopes.select(*keep, F.posexplode(data_col).alias("pos", "record"))


def wrap(records: DataFrame, group_keys, order_col: str, record_col: str, header: dict) -> DataFrame:
    """Gather flat records back into one envelope per group, in ``order_col`` order.

    ``header`` maps envelope field names to columns evaluated per group
    (for example ``{"type": F.col("feed"), "page": F.col("page")}``).
    """
    agg = [F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("_o"), F.col(record_col).alias("_r")))).alias("_items")]
    agg += [F.first(c).alias(n) for n, c in header.items()]
    grouped = records.groupBy(*group_keys).agg(*agg)
    return grouped.select(
        *group_keys,
        F.transform("_items", lambda x: x["_r"]).alias("data"),
        *[F.col(n) for n in header],
    )


def topic_of(feed: Column) -> Column:
    """The topic a feed is published to; null for an unknown feed name."""
    mapping = F.create_map(*[x for kv in FEED_TOPICS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.try_element_at(mapping, feed)


def latest_copies_or_rejects(decoded: DataFrame, order=MESSAGE_ORDER, keys=PAGE_KEY) -> DataFrame:
    """The latest accepted copy per page key and, in the same aggregate, one row per rejected message.

    A rejected message is grouped by its own (topic, partition, offset), so
    copies of it collapse and it never competes with accepted copies. One
    decoding pass then feeds both the quarantine (``error`` not null) and the
    load (``error`` null).
    """
    reject_of = F.when(F.col("error").isNotNull(), F.struct("topic", "partition", "offset"))
    tagged = decoded.withColumn("_reject_of", reject_of)
    payload = [c for c in tagged.columns if c not in (*keys, "_reject_of")]
    return (
        tagged.groupBy(*keys, "_reject_of")
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
        .select(*keys, "_latest.*")
    )
