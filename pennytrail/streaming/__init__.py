"""Structured Streaming jobs over the message tables.

Each takes a session, the folder of input tables, an `output_dir` and an `interval`. Without an
interval it processes what has arrived, stops and returns its stored result; called again with the
same `output_dir` it carries on from there. With one, such as "30 seconds", it keeps running.

Messages can be repeated or delayed for any length of time and must still count exactly once, so
no job sets a watermark.
"""
