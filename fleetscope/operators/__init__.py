"""DataFrame -> DataFrame operators over telemetry, processes, dimensions and tickets."""
