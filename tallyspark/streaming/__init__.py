"""Long-running jobs on Structured Streaming: checkpointed, restartable, idempotent per batch."""
