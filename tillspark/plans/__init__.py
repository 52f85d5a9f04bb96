"""The jobs: pricing, reports, checks, analytics, models and export."""
