"""Predefined queries, each taking a Spark session and the folder of the input tables.

Queries that write output use a unique path in the shared checkpoint folder and read the result
back. To choose the output path, call the job in `sigatlas.plans` instead.

Each query that can be expressed in SQL has an independent reference implementation in an adjacent
`.sql` file. The tests validate the Spark results against these definitions.
"""
