"""Structured Streaming jobs: staging, marts and landing loads kept current
as rows and files arrive, restartable from their checkpoints."""
