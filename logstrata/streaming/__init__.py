"""Structured Streaming jobs that recover from restarts and never drop late data.

Log lines can arrive days late and must still be counted, so no job uses an event-time watermark.
Keys and counts are kept in Spark's state store. Sessions and retries, where a late row affects
adjacent events, are kept in tables partitioned by day. Each batch reads only the days it needs.
"""
