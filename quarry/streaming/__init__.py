"""Structured Streaming versions of the running totals.

Each job is a stateful streaming aggregation in ``update`` mode: Spark keeps
the running totals in its state store (checkpointed with the offsets), and
every micro-batch emits only the keys it changed.  ``foreachBatch`` appends
those rows to a keyed table read as the latest version per key (see
``keyed_table``); a batch replayed after a restart repeats identical rows
under the same batch id, so nothing is counted twice.
"""
