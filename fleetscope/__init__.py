"""fleetscope: Spark analytics for fleets of devices that report telemetry about once a minute.

Raw hardware, network and process samples are normalised, outages (missing minutes), reboots and
alert episodes are detected, and availability, repair times, SLA forecasts, health and risk scores are
computed per display, zone and company.  Every operator is a DataFrame transformation built from
Spark's own functions; nested JSON reports are a thin last step over the flat tables.
"""

__version__ = "0.1.0"
