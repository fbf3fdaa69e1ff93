"""Streaming loads over deliveries that land as files in a raw zone.

Each job reads the raw zone with a fixed schema, keeps its progress in a checkpoint and
writes every micro-batch into a folder named by the batch id, overwriting it: a batch that
is replayed after a failure rewrites the same folder, so no row is lost or repeated.
"""
