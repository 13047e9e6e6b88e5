"""Structured Streaming jobs that incrementally update stored tables.

CRM rows can arrive days late and must still be processed, so no job sets a watermark. Results are independent of batch
boundaries, arrival order and restarts. Each job has one function that starts it on streaming DataFrames, and a
`stream_...` function that replays an extract through it to backfill a new store or try out the job.
"""
