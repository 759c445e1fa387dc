"""Structured Streaming versions of the load, staging and mart jobs.

Trips can arrive weeks late and must all be counted, so no job sets a watermark.
"""
