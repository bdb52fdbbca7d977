"""Streaming jobs that keep the store up to date as event and history files arrive.

Rows can arrive days late, be duplicated, or supersede an earlier value. A watermark would drop
them, so these jobs merge each micro-batch into stored tables and update only the affected rows. The
result is independent of arrival order and batching. Each job returns its stored result when it ends.
"""
