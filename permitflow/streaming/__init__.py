"""Structured Streaming jobs: checkpointed, restartable and idempotent per
micro-batch, so a stop, a restart or a redelivered row never changes the result."""
