"""Structured Streaming versions of the enrichment and the regional funnel."""
