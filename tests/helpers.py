import datetime as dt

from tidewater.sources import topics


def topic_of(spark, values, partitions=None, offsets=None):
    """A topic DataFrame whose records carry the given values, seq 0, 1, 2, ..."""
    rows = []
    for i, v in enumerate(values):
        part = partitions[i] if partitions else 0
        off = offsets[i] if offsets else i
        rows.append((i, part, off, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=i), v))
    return spark.createDataFrame(rows, topics.TOPIC_SCHEMA)


def rows_of(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
