"""Structured Streaming jobs that update results incrementally as log files arrive.

Records can arrive months late, so no job uses a watermark. Late rows are never dropped, and
results do not depend on arrival order. State therefore grows with the number of distinct keys.
It is stored off-heap in RocksDB unless the session configures another state store.

After a stateful operator, static tables are always left-joined and unmatched rows are filtered
later. An inner join with an empty table may skip reading the stream, leaving its state uncommitted.
"""
