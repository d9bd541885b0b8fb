"""Operators: flattening, rollups over tumbling windows, and the lateness rule."""
