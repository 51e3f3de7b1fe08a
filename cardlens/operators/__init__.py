"""DataFrame-to-DataFrame jobs: staging, dimensions, fact, summaries,
measures, reports, data-quality checks and profiles."""
