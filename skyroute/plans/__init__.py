"""Multi-stage jobs (landing -> bronze -> silver -> gold)."""
