"""Structured Streaming jobs.

No job uses a watermark: late and duplicate rows can arrive with unbounded delay, and late data must not be dropped.
Each job resumes from its checkpoint and produces the same result regardless of micro-batch boundaries.
"""
