"""Structured Streaming jobs that process new files, update stored tables and then stop.

Corrections arrive weeks late and no data may be dropped, so there are no watermarks. State that
grows with the fact data is kept in the stored tables instead of in executor memory.
"""
