"""Shared plans: the fleet model and ordered (per-key, time-ordered) scans."""
