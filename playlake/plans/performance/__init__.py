"""Media performance analytics: rankings, comparisons, trends over time and library-level metrics."""
