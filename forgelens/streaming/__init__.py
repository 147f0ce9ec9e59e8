"""Streaming jobs that incrementally update tables as raw files and API responses arrive.

Records can arrive months late and must still be counted, so no watermark is set. State is kept in
the warehouse tables rather than in executor state stores, where it could never be evicted. Each
micro-batch is aggregated independently and merged into the affected partitions.
"""
