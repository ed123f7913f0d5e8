"""DataFrame transforms: enrichment, detection, summaries, changelog and quality checks."""
