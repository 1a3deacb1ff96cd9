"""Structured Streaming jobs that keep a warehouse's tables up to date.

One stream logs incoming readings, and the streams for runs, checks and models consume that log; see `log`.

Devices upload hours or days late, so no stream uses a watermark. The output tables hold the state: each
micro-batch finds its earliest affected timestamp per home and recomputes the derived rows from that point
with the batch operators. The result is written as a correction, so cost is proportional to the data changed.
Replaying a batch is idempotent. Only `live` never revises its earlier output.
"""
