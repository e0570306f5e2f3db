"""Batch jobs. Each takes its inputs and an output location, and commits a snapshot there."""
