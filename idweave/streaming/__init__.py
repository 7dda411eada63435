"""File-stream variants of the incremental jobs and stream-maintained reports."""
