"""Structured Streaming jobs.

By default a job processes all available data and returns the table it maintains; given an
``interval`` such as ``"1 minute"`` it runs until stopped. When restarted on the same ``lake``
it resumes from its checkpoint. No job sets a watermark, because events arrive days late and none
may be dropped. State that grows with event volume is stored in bucketed tables instead of in memory.
"""
