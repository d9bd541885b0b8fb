"""Continuous rollups: queue sources, exactly-once closed-window emission."""
