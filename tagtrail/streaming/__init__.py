"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

No job sets a watermark by default, because a message that arrives days late may be the only sighting of its tag.
"""
