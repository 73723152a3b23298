"""DataFrame-to-DataFrame operators, grouped by pipeline stage."""
