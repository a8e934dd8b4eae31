"""Structured Streaming jobs that update published tables as deliveries arrive.

Each job returns its running query. It processes the available data and stops, or keeps running if ``every`` sets a
trigger interval. Results are independent of delivery order and restarts.
"""
