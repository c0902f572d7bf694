"""Structured Streaming jobs: files arriving in a folder are processed with
checkpointed progress; each job can run continuously or on demand
(``availableNow``) until all available files are done."""
