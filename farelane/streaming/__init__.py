"""Structured Streaming jobs, all of which can be stopped and resumed at any point.

Order-independent aggregates use Spark's state store. For jobs that emit a result per trip in
arrival order, the state store would send a hot key to a single task. These jobs instead run the
sliced batch operators on each micro-batch and persist their state in tables between batches.
"""
