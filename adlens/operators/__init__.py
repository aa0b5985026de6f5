"""DataFrame-to-DataFrame jobs of the bid-log pipeline."""
