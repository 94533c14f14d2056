"""DataFrame-to-DataFrame operators: insight flattening, cleaning and loading,
dimension merges, reports and rankings."""
