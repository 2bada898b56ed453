"""Domain jobs: staging, enrichment, reports, history, landing and models."""
