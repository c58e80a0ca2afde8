"""Checkpointed streaming jobs that write to warehouse tables."""
