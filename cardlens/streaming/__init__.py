"""Structured Streaming jobs over the transaction feed.

The feed is read as a file stream with its declared schema; progress and
aggregation state live in the query's checkpoint folder, so a stopped job
restarted on the same folders resumes where it stopped.  No watermark is
set: late rows always count in their own month, day or customer, and no
group is ever closed early.
"""
