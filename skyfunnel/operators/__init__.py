"""DataFrame -> DataFrame building blocks of the funnel and attribution jobs."""
