"""First-payment default analytics for a store card: cohorts, proposal ingestion, cleaning and models."""
