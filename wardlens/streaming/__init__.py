"""Streaming jobs that incrementally update stored results as new files arrive.

Late data is never dropped, because a correction may restate a reading of any age. There are
therefore no watermarks; state is bounded by the number of patients instead. Each job produces the
same table as its batch counterpart, regardless of micro-batch boundaries and order.

State lives in Spark's state store, and each micro-batch's changed rows are written as plain
Parquet. Spark cannot split a skewed join key inside a stateful query, so stream-static joins run in
a stateless query upstream. Cells need no state, as they are deduplicated by highest ``seq``.
"""
