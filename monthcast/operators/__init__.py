"""DataFrame operators: extract, forecast, holidays, quality checks, versions, sinks."""
