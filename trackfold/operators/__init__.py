"""DataFrame-level operators: milestone folding, enrichment joins, audits, graphs, models."""
