"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer with its sink and checkpoint set; the caller
chooses the trigger and starts it. No job uses a watermark, because clicks may arrive days late and must
still be counted. All jobs recover from a restart without losing or duplicating rows.
"""
