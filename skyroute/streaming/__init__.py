"""Structured Streaming versions of the loads.

Every query keeps its progress in a checkpoint folder, so it can be stopped
and restarted at any point: a restart resumes from the last committed batch
without skipping or repeating input.  ``available_now=True`` processes what
has arrived and stops (a scheduled run); otherwise the query keeps running
with the given processing-time trigger.
"""
