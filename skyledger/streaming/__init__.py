"""Structured Streaming jobs that update tables as feed files land.

Corrections can arrive years late and must still be applied, so no watermark could safely evict
state. The jobs therefore store their state in partitioned tables instead of executor memory, and
apply each micro-batch with an idempotent, order-independent merge. This also makes it safe to
replay a batch after a restart.
"""
