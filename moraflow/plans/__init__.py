"""Runnable jobs. Each query function takes ``(spark, root)``, where ``root`` is the folder holding
the input tables, and returns the result DataFrame (lazy unless the job must write first)."""
