"""Structured Streaming jobs over the append-only inputs: deliveries and the prediction log.

Every job takes ``(spark, data_dir, out_dir, pace)``. By default it processes all available files,
stops, and returns its stored result. When rerun with the same ``out_dir``, it resumes from its
checkpoint and processes only new files. Late data is never dropped, so there are no watermarks,
and state is stored in RocksDB rather than on the heap.
"""
