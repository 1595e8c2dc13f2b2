"""Streaming jobs that update warehouse tables. Each function starts and returns a query.

Late rows must never be dropped, so watermarks cannot be used to evict Spark's streaming state.
State is stored in warehouse tables instead. Each micro-batch is pre-aggregated before the shuffle,
updates only the keys it contains, and is committed atomically with its batch id.
"""
