"""Structured Streaming jobs. Each commits one snapshot per micro-batch and resumes where it stopped."""
