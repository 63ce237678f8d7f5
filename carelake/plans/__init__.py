"""Multi-step jobs that read deliveries and write tables."""
