"""Structured Streaming jobs.

Each job processes micro-batches with the batch operators and stores its state in tables. This lets
a skewed device key be spread across many tasks, which per-key stateful operators cannot do.
"""
