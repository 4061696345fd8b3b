"""Structured Streaming jobs that keep warehouse tables up to date as files arrive.

Events can arrive weeks late or be redelivered long after their first delivery, and none may be
dropped or double-counted. No watermark could safely evict that state, so it is stored in
date-partitioned warehouse tables rather than executor memory, and each micro-batch reads only the
dates it affects. Every write is a load named after its batch, so replays after a restart are
idempotent.
"""
