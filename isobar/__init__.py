"""isobar: weather-station analytics on Apache Spark.

The package turns station readings (temperature, precipitation), a station
catalogue, region lists and forecast targets into typed DataFrames and offers
composable DataFrame-to-DataFrame operators and end-to-end analyses built on
them: yearly extremes, threshold counts, monthly means, station screening,
regional precipitation, temperature anomalies against a long-term baseline,
kernel-regression forecasts, data-quality reports, delivery loading with a
quarantine, and Structured Streaming versions of the running aggregates.

Everything is expressed with built-in DataFrame and SQL expressions so that
Catalyst plans it and Tungsten runs it; no operator collects data to the
driver.

Layout:

* ``isobar.sources``   readers, delivery parsing and writers
* ``isobar.functions`` column expressions (calendar, geometry, kernels, text)
* ``isobar.operators`` reusable table operators (filters, joins, aggregates, ranking)
* ``isobar.plans``     end-to-end analyses and their ``run_*`` entry points
* ``isobar.streaming`` streaming versions of the running aggregates
"""

__version__ = "0.1.0"
