"""skyfunnel: clickstream funnel analytics and booking attribution on Spark.

The package turns two raw tables -- website tracking events and booking
confirmations -- into daily funnel reports per airline site: impressions,
page views, searches, popup opens, mean searched fare, and bookings,
passengers and revenue credited to the visitor's last interaction.

Layout:
    sources/    readers with explicit schemas, batch ingest jobs
    functions/  column expressions (JSON payload, URL and fare cleaning, ...)
    operators/  DataFrame -> DataFrame building blocks (filters, attribution,
                ordered look-back, report assembly)
    plans/      complete jobs over table paths, one function per job
    streaming/  Structured Streaming versions of the incremental jobs
"""

from skyfunnel.config import ReportConfig, V1, V2

__all__ = ["ReportConfig", "V1", "V2"]
