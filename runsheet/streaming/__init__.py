"""Continuous loading and monitoring with Structured Streaming.

Corrections can arrive months late and must still be applied, so no stream uses a watermark. State
that never expires is stored in warehouse tables rather than in executor memory.
"""
