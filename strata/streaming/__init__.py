"""Structured Streaming jobs over landing folders.

Files are picked up once each (the file source records what it has processed in
its checkpoint), in modification-time order; a file's modification time is its
arrival. Every job can be stopped and restarted from its checkpoint, and every
``foreachBatch`` step is written so that replaying a micro-batch changes nothing.
"""
