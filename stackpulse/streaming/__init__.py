"""Streaming jobs: the health check, landing, live status, alerts and availability."""
