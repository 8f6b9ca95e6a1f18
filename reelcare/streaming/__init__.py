"""Structured Streaming jobs that incrementally update stored tables.

Rows may arrive arbitrarily late, so no job sets a watermark. Each job processes the available data
and stops; rerun it with the same ``output`` to resume, or pass a trigger interval as ``every`` (such as
``"1 minute"``) to keep it running. ``files_per_batch`` limits the size of a micro-batch.

Running totals are kept in Spark's keyed state or in the stored rows themselves. A micro-batch appends to a table or
rewrites the Parquet partitions containing its keys, so prefer fewer, larger batches when keys span many partitions.
"""
