"""adlens: Spark jobs for mobile-advertising bid logs.

The package locates bid events by IP address, reports the request-to-click
funnel by region, app, device, network, carrier and channel, builds a geohash
to trade-area lookup, links device ids into users and keeps decaying daily
audience profiles that export as search documents.

Every job is a function from DataFrames to a DataFrame, with I/O at the edges
(``adlens.sources``); ``adlens.plans.jobs`` wires them to table folders.
"""

__all__ = ["schema", "session"]
