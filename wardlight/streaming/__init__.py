"""Structured Streaming jobs.

Each job incrementally processes new input, updates its stored result and returns that result. When rerun with the
same ``output_dir``, it resumes from its checkpoint with exactly-once semantics. By default no job drops late data,
so results do not depend on micro-batch boundaries or arrival order.
"""
