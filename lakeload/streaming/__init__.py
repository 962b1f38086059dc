"""The directory load as a restartable Structured Streaming job."""
