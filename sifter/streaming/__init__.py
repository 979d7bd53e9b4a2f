"""The triggered, checkpointed update job and the jobs built on it."""
