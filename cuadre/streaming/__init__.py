"""Incremental and streaming jobs: checkpointed file streams over archived exports."""
